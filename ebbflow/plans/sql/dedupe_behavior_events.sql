-- One row per event_id.
SELECT DISTINCT ON (event_id) * FROM behavior_events
