-- Running counts 1..c of every cleaned word with total c.
WITH s AS (
  SELECT line_id, value, regexp_replace(value, ',+$', '') AS stripped FROM word_lines
), l AS (
  SELECT line_id, CASE WHEN stripped = '' AND value <> '' THEN [] ELSE string_split(stripped, ',') END AS pieces
  FROM s
), raw AS (
  SELECT line_id, CAST(unnest(range(0, len(pieces))) AS INTEGER) AS pos, unnest(pieces) AS token FROM l
)
, clean AS (
  SELECT line_id, pos,
         regexp_replace(lower(replace(token, 'İ', 'i' || chr(775))), '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g') AS token
  FROM raw
)
, c AS (SELECT token AS word, count(*) AS cnt FROM clean WHERE token <> '' GROUP BY token)
SELECT word, unnest(range(1, cnt + 1)) AS running_count FROM c
