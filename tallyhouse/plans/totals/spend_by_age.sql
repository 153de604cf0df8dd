SELECT age, count(*) AS order_count, count(DISTINCT uid) AS buyers,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount,
       CAST(coalesce(sum(amount) FILTER (NOT is_known), 0) AS DECIMAL(28, 2)) AS unmatched_amount
FROM priced_orders
GROUP BY age
