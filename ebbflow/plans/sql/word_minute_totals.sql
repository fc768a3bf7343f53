-- At each minute end, the all-time total of every word active in that minute.
WITH a AS (SELECT word, n, epoch_us(arrival_ts) // 60000000 AS m FROM tallies WHERE word IS NOT NULL)
, pm AS (SELECT word, m, sum(coalesce(n, 0)) AS t FROM a GROUP BY word, m)
SELECT word, make_timestamp((m + 1) * 60000000) AS fire_time,
       CAST(sum(t) OVER (PARTITION BY word ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM pm
