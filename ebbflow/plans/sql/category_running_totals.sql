-- Per order, the running amount of its category in seq order.
SELECT seq, category, amount,
       sum(amount) OVER (PARTITION BY category ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_total
FROM order_events WHERE category IS NOT NULL AND amount IS NOT NULL
