-- Each hour is compared with the latest kept time of all hours before it.
WITH p AS (
  SELECT date_trunc('hour', arrival_ts) AS batch_start, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM traffic_lines
), o AS (
  SELECT batch_start, CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                           THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS t,
         len(f) < 7 AS short, coalesce(f[3] = 'E', false) AS e,
         coalesce(regexp_full_match(f[7], '[0-9]+') AND try_cast(f[7] AS BIGINT) IS NOT NULL, false) AS number
  FROM p
), r AS (
  SELECT batch_start, t, short OR e AND (t IS NULL OR NOT number) AS rejected, NOT short AND NOT e AS filtered FROM o
), w AS (
  SELECT b.batch_start, max(r.t) - INTERVAL 10 SECOND AS watermark
  FROM (SELECT DISTINCT batch_start FROM r) b
  LEFT JOIN r ON r.batch_start < b.batch_start AND NOT r.rejected AND NOT r.filtered
  GROUP BY b.batch_start
), m AS (
  SELECT r.*, w.watermark, NOT rejected AND NOT filtered AS kept,
         coalesce(date_trunc('minute', t) + INTERVAL 1 MINUTE <= w.watermark, false) AS behind
  FROM r JOIN w USING (batch_start)
)
SELECT batch_start, count(*) AS lines, count(*) FILTER (rejected) AS rejected, count(*) FILTER (filtered) AS filtered,
       count(*) FILTER (kept AND behind) AS late, count(*) FILTER (kept AND NOT behind) AS counted, watermark
FROM m GROUP BY batch_start, watermark
