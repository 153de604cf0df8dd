WITH months AS (
    SELECT cate_id, CAST(date_trunc('month', buy_date) AS DATE) AS month_start,
           count(*) AS order_count, count(DISTINCT uid) AS buyers,
           CAST(sum(discount_value) AS DECIMAL(28, 2)) AS discount,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
    FROM priced_orders
    WHERE buy_date IS NOT NULL AND cate_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, CAST(m.amount - earlier.amount AS DECIMAL(28, 2)) AS amount_change
FROM months m
LEFT JOIN months earlier
    ON m.cate_id = earlier.cate_id AND m.month_start = earlier.month_start + INTERVAL 1 MONTH
