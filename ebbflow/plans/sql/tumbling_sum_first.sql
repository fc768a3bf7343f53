-- Sum per word per 5 s window with the event time of its first-arrived counted row.
WITH w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM tallies
)
SELECT arg_min(ts_ms, seq) AS ts_ms, word, make_timestamp((ts_ms // 5000) * 5000 * 1000) AS window_start,
       make_timestamp(((ts_ms // 5000) * 5000 + 5000) * 1000) AS window_end,
       CAST(sum(coalesce(n, 0)) AS BIGINT) AS total
FROM w WHERE word IS NOT NULL AND (wm IS NULL OR (ts_ms // 5000) * 5000 + 5000 > wm)
GROUP BY word, (ts_ms // 5000)
