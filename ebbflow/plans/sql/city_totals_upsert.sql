-- Final totals per (province, city).
SELECT province, city, sum(amount) AS total, count(*) AS orders, max(seq) AS last_seq
FROM order_events WHERE province IS NOT NULL AND city IS NOT NULL AND amount IS NOT NULL
GROUP BY province, city
