-- Every domain and day with traffic is laid out as 288 slots of five minutes.
WITH p AS (
  SELECT string_split(value, chr(9)) AS f FROM traffic_lines
), kept AS (
  SELECT f[6] AS domain, try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS t, try_cast(f[7] AS BIGINT) AS traffic
  FROM p
  WHERE len(f) >= 7 AND f[3] = 'E' AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL AND regexp_full_match(f[7], '[0-9]+')
    AND try_cast(f[7] AS BIGINT) IS NOT NULL
), days AS (
  SELECT DISTINCT domain, CAST(t AS DATE) AS day FROM kept
), slots AS (
  SELECT domain, day, CAST(day AS TIMESTAMP) + to_minutes(5 * i) AS slot FROM days, range(288) r(i)
), filled AS (
  SELECT s.domain, s.day, s.slot, coalesce(sum(k.traffic), 0) AS traffic
  FROM slots s LEFT JOIN kept k ON k.domain = s.domain AND k.t >= s.slot AND k.t < s.slot + to_minutes(5)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY domain, day ORDER BY traffic DESC, slot) AS r FROM filled
)
SELECT domain, day, CAST(sum(traffic) AS BIGINT) AS total, CAST(max(traffic) AS BIGINT) AS peak,
       max(slot) FILTER (r = 1) AS peak_start, CAST(max(traffic) FILTER (r = 15) AS BIGINT) AS p95
FROM ranked GROUP BY domain, day
