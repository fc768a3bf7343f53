-- Per event, the user's behaviours so far in event_id order, nulls and repeats kept.
WITH h AS (
  SELECT event_id, user_id,
         list(behavior) OVER (PARTITION BY user_id ORDER BY event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS history
  FROM behavior_events WHERE user_id IS NOT NULL
)
SELECT event_id, user_id, history, CAST(len(history) AS INTEGER) AS history_len FROM h
