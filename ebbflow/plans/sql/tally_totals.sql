-- Final sum and row count per word (null word is a group).
SELECT word, CAST(sum(n) AS BIGINT) AS total, count(*) AS rows FROM tallies GROUP BY word
