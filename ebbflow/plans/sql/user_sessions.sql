-- Per-user sessions split by more than 30 minutes of inactivity, copies counted once.
WITH d AS (
  SELECT DISTINCT ON (event_id) * FROM behavior_events WHERE user_id IS NOT NULL AND ts_ms <> 0
), g AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) > 1800000
                 THEN 1 ELSE 0 END AS brk
  FROM d
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT user_id, make_timestamp(min(ts_ms) * 1000) AS session_start,
       make_timestamp((max(ts_ms) + 1800000) * 1000) AS session_end,
       count(*) AS events, count(DISTINCT item_id) AS items,
       CAST(sum(CASE WHEN lower(trim(behavior)) = 'buy' THEN 1 ELSE 0 END) AS BIGINT) AS buys
FROM s GROUP BY user_id, sid
