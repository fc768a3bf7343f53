-- Rows whose 10 s window had closed when they arrived.
WITH w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM tallies
)
SELECT seq, word, ts_ms, n, wm AS watermark_ms FROM w
WHERE wm IS NOT NULL AND (ts_ms // 10000) * 10000 + 10000 <= wm
