-- Occurrence number of each row within its word, in seq order.
SELECT seq, word, row_number() OVER (PARTITION BY word ORDER BY seq) AS occurrence
FROM tallies WHERE word IS NOT NULL
