-- Sum per word per 5 s window of arrival time.
WITH a AS (SELECT *, epoch_us(arrival_ts) AS us FROM tallies WHERE word IS NOT NULL)
SELECT word, make_timestamp((us // 5000000) * 5000000) AS window_start,
       make_timestamp((us // 5000000) * 5000000 + 5000000) AS window_end,
       CAST(sum(coalesce(n, 0)) AS BIGINT) AS total
FROM a GROUP BY word, us // 5000000
