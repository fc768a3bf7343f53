-- Top three items per behaviour and sliding window by event count.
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
, g AS (
  SELECT item_id, behavior, ws, count(*) AS view_count FROM c
  WHERE item_id IS NOT NULL AND behavior IS NOT NULL GROUP BY item_id, behavior, ws
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ws, behavior ORDER BY view_count DESC, item_id) AS rank FROM g
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end,
       behavior, CAST(rank AS INTEGER) AS rank, item_id, view_count
FROM r WHERE rank <= 3
