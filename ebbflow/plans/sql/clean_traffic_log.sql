-- Level-E traffic lines with a strict time and an all-digit traffic value.
WITH p AS (
  SELECT line_id, string_split(value, chr(9)) AS f FROM traffic_lines
)
SELECT line_id,
       try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS event_time,
       f[6] AS domain,
       try_cast(f[7] AS BIGINT) AS traffic
FROM p
WHERE len(f) >= 7 AND f[3] = 'E'
  AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_full_match(f[7], '[0-9]+') AND try_cast(f[7] AS BIGINT) IS NOT NULL
