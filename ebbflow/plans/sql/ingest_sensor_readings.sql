-- Sensor lines with at least three pieces, an integral time and a numeric temperature.
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM reading_lines)
SELECT line_id, f[1] AS sensor_id, try_cast(f[2] AS BIGINT) AS ts_ms, try_cast(f[3] AS DOUBLE) AS temperature
FROM p
WHERE len(f) >= 3 AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
  AND trim(f[3]) <> '' AND try_cast(f[3] AS DOUBLE) IS NOT NULL
