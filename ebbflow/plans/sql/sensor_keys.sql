-- Each parsed reading's sensor id as a 32-bit integer, null when not integral.
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM reading_lines)
SELECT line_id,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS INTEGER) END AS sensor_key
FROM p
WHERE len(f) >= 3 AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
  AND trim(f[3]) <> '' AND try_cast(f[3] AS DOUBLE) IS NOT NULL
