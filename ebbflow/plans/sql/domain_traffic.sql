-- Level-E traffic per domain per 60 s event-time window; a line counts while
-- its window ends after the largest earlier time minus 10 s.
WITH p AS (
  SELECT line_id, string_split(value, chr(9)) AS f FROM traffic_lines
), k AS (
  SELECT line_id, try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS event_time, f[6] AS domain,
         try_cast(f[7] AS BIGINT) AS traffic
  FROM p
  WHERE len(f) >= 7 AND f[3] = 'E'
    AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(f[7], '[0-9]+') AND try_cast(f[7] AS BIGINT) IS NOT NULL
), w AS (
  SELECT *, epoch_ms(event_time) AS t_ms,
         max(epoch_ms(event_time)) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 10000 AS wm_ms
  FROM k
)
SELECT make_timestamp((t_ms // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((t_ms // 60000) * 60000 + 60000) * 1000) AS window_end,
       strftime(make_timestamp((t_ms // 60000) * 60000 * 1000), '%Y-%m-%d %H:%M:%S') || '-' ||
       strftime(make_timestamp(((t_ms // 60000) * 60000 + 60000) * 1000), '%Y-%m-%d %H:%M:%S') AS label,
       domain, CAST(sum(traffic) AS BIGINT) AS traffic
FROM w
WHERE wm_ms IS NULL OR (t_ms // 60000) * 60000 + 60000 > wm_ms
GROUP BY ALL
