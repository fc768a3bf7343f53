-- Sum per word per event-time session (gap over 10 s splits); late rows dropped.
WITH w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM tallies
)
, k AS (SELECT * FROM w WHERE word IS NOT NULL AND (wm IS NULL OR ts_ms + 10000 > wm))
, g AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY word ORDER BY ts_ms) > 10000 THEN 1 ELSE 0 END AS brk
  FROM k
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY word ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT arg_min(ts_ms, seq) AS ts_ms, word, make_timestamp(min(ts_ms) * 1000) AS session_start,
       make_timestamp((max(ts_ms) + 10000) * 1000) AS session_end, CAST(sum(coalesce(n, 0)) AS BIGINT) AS total
FROM s GROUP BY word, sid
