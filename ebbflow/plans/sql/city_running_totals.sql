-- Per order, the running amount of its (province, city) in seq order.
SELECT seq, province, city, amount,
       sum(amount) OVER (PARTITION BY province, city ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM order_events WHERE province IS NOT NULL AND city IS NOT NULL AND amount IS NOT NULL
