-- Traffic lines that cannot be parsed, with the first reason found.
WITH p AS (
  SELECT line_id, "partition", "offset", value, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM traffic_lines
), r AS (
  SELECT line_id, "partition", "offset", value,
    CASE
      WHEN len(f) < 7 THEN 'short_line'
      WHEN f[3] = 'E' AND NOT (regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                               AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_time'
      WHEN f[3] = 'E' AND NOT (regexp_full_match(f[7], '[0-9]+') AND try_cast(f[7] AS BIGINT) IS NOT NULL)
        THEN 'bad_traffic'
    END AS reason
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
