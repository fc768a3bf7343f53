-- Per row in seq order, the running total of its word.
SELECT seq, word, n,
       CAST(sum(coalesce(n, 0)) OVER (PARTITION BY word ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM tallies WHERE word IS NOT NULL
