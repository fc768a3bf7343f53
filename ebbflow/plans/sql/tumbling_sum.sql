-- Sum per word per 10 s event-time window, rows counted while their window is open.
WITH w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM tallies
)
SELECT word, make_timestamp((ts_ms // 10000) * 10000 * 1000) AS window_start,
       make_timestamp(((ts_ms // 10000) * 10000 + 10000) * 1000) AS window_end,
       CAST(sum(coalesce(n, 0)) AS BIGINT) AS total
FROM w WHERE word IS NOT NULL AND (wm IS NULL OR (ts_ms // 10000) * 10000 + 10000 > wm)
GROUP BY ALL
