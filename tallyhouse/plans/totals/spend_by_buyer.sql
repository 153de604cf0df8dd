SELECT uid, age, is_known, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM priced_orders
GROUP BY uid, age, is_known
