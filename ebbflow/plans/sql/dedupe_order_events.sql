-- First submission of every order.
SELECT seq, order_id, user_id, category, province, city, amount, create_ms
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS rn FROM order_events)
WHERE rn = 1
