-- Upper-cased tokens equal to a routing tag ignoring case.
WITH s AS (
  SELECT line_id, upper(replace(replace(value, 'ß', 'SS'), 'ﬁ', 'FI')) AS value FROM word_lines
), s2 AS (
  SELECT line_id, value, regexp_replace(value, ',+$', '') AS stripped FROM s
), l AS (
  SELECT line_id, CASE WHEN stripped = '' AND value <> '' THEN [] ELSE string_split(stripped, ',') END AS pieces
  FROM s2
), up AS (
  SELECT line_id, CAST(unnest(range(0, len(pieces))) AS INTEGER) AS pos, unnest(pieces) AS token FROM l
)
SELECT t.tag, line_id, pos, token AS word, 1 AS n
FROM up JOIN (VALUES ('gibrasa'), ('miwenrenul')) t(tag) ON lower(up.token) = lower(t.tag)
