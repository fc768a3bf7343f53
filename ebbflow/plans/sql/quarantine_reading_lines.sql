-- Sensor lines skipped by the ingest, with the first reason found.
WITH p AS (SELECT line_id, value, string_split(value, ',') AS f FROM reading_lines)
, r AS (
  SELECT line_id, value, CASE
    WHEN len(f) < 3 THEN 'short_line'
    WHEN NOT (regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL) THEN 'bad_time'
    WHEN NOT (trim(f[3]) <> '' AND try_cast(f[3] AS DOUBLE) IS NOT NULL) THEN 'bad_temperature'
  END AS reason
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
