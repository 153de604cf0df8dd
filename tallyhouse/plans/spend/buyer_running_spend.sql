SELECT uid, buy_date, CAST(spent AS DECIMAL(28, 2)) AS amount,
       CAST(sum(spent) OVER in_order AS DECIMAL(28, 2)) AS running_amount,
       CAST(sum(spent) OVER (in_order RANGE INTERVAL 29 DAYS PRECEDING) AS DECIMAL(28, 2)) AS amount_30d,
       CAST(buy_date - lag(buy_date) OVER in_order AS INTEGER) AS days_since_previous
FROM (
    SELECT uid, buy_date, sum(amount) AS spent
    FROM priced_orders
    WHERE uid IS NOT NULL AND buy_date IS NOT NULL
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY uid ORDER BY buy_date)
