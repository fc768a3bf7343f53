-- Every five consecutive rows folded with addition (null as 0).
WITH r AS (SELECT *, row_number() OVER (ORDER BY seq) AS rn FROM tallies)
, c AS (SELECT *, (rn - 1) // 5 AS window_no FROM r)
SELECT window_no, CAST(sum(coalesce(n, 0)) AS BIGINT) AS reduced FROM c GROUP BY window_no HAVING count(*) = 5
