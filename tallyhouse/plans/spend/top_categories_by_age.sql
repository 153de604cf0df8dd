SELECT age,
       CAST(row_number() OVER (PARTITION BY age ORDER BY sum(amount) DESC, cate_id) AS INTEGER) AS place,
       cate_id, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM priced_orders
WHERE cate_id IS NOT NULL
GROUP BY age, cate_id
QUALIFY place <= 5
