-- Sum per word per 60 s window (10 s delay), labelled with the formatted bounds.
WITH w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM tallies
)
SELECT strftime(make_timestamp((ts_ms // 60000) * 60000 * 1000), '%Y-%m-%d %H:%M:%S') || '-' ||
       strftime(make_timestamp(((ts_ms // 60000) * 60000 + 60000) * 1000), '%Y-%m-%d %H:%M:%S') AS label,
       word, CAST(sum(coalesce(n, 0)) AS BIGINT) AS total,
       make_timestamp((ts_ms // 60000) * 60000 * 1000) AS window_start
FROM w WHERE word IS NOT NULL AND (wm IS NULL OR (ts_ms // 60000) * 60000 + 60000 > wm - 10000)
GROUP BY word, (ts_ms // 60000)
