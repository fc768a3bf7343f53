-- Events per item and behaviour in 10-minute windows sliding by 1 minute,
-- each row counted only in windows still open when it arrived.
WITH w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY event_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM behavior_events
), x AS (
  SELECT item_id, behavior, counts, ts_ms, wm,
         ((ts_ms // 60000) - k) * 60000 AS ws
  FROM w, range(0, 10) r(k)
), c AS (
  SELECT * FROM x WHERE wm IS NULL OR ws + 600000 > wm
)
SELECT item_id, behavior, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 600000) * 1000) AS window_end, count(*) AS view_count
FROM c GROUP BY item_id, behavior, ws
