-- Sum per word per arrival-time session (gap over 10 s splits).
WITH a AS (SELECT *, epoch_us(arrival_ts) AS us FROM tallies WHERE word IS NOT NULL)
, g AS (
  SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY word ORDER BY us) > 10000000 THEN 1 ELSE 0 END AS brk FROM a
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY word ORDER BY us, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT word, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 10000000) AS session_end,
       CAST(sum(coalesce(n, 0)) AS BIGINT) AS total, count(*) AS rows
FROM s GROUP BY word, sid
