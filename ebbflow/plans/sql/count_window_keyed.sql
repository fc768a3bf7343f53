-- Sum of every five consecutive rows of each word; incomplete tails omitted.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq) AS rn FROM tallies WHERE word IS NOT NULL)
SELECT word, (rn - 1) // 5 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(coalesce(n, 0)) AS BIGINT) AS total
FROM r GROUP BY word, (rn - 1) // 5 HAVING count(*) = 5
