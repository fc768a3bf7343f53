-- Per five-row window: seqs and values in order and the sum of the values.
WITH r AS (SELECT *, row_number() OVER (ORDER BY seq) AS rn FROM tallies)
, c AS (SELECT *, (rn - 1) // 5 AS window_no FROM r)
SELECT window_no, list(seq ORDER BY seq) AS seqs, list(n ORDER BY seq) AS "values",
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total
FROM c GROUP BY window_no HAVING count(*) = 5
