-- Raw comma-separated tokens; trailing empty pieces removed.
WITH s AS (
  SELECT line_id, value, regexp_replace(value, ',+$', '') AS stripped FROM word_lines
), l AS (
  SELECT line_id, CASE WHEN stripped = '' AND value <> '' THEN [] ELSE string_split(stripped, ',') END AS pieces
  FROM s
), raw AS (
  SELECT line_id, CAST(unnest(range(0, len(pieces))) AS INTEGER) AS pos, unnest(pieces) AS token FROM l
)
SELECT * FROM raw
