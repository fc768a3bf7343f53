-- Sum of every five consecutive rows of the whole feed.
WITH r AS (SELECT *, row_number() OVER (ORDER BY seq) AS rn FROM tallies)
, c AS (SELECT *, (rn - 1) // 5 AS window_no FROM r)
SELECT window_no, min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(coalesce(n, 0)) AS BIGINT) AS total
FROM c GROUP BY window_no HAVING count(*) = 5
