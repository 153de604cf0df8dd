WITH limits AS (
    SELECT uid, min(TRY_CAST(user_limit AS DECIMAL(18, 2))) AS user_limit
    FROM t_user
    WHERE regexp_full_match(user_limit, '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
    GROUP BY uid
),
running AS (
    SELECT uid, arrived_at AS alerted_at, row_number() OVER in_order AS order_count,
           CAST(sum(amount) OVER in_order AS DECIMAL(28, 2)) AS running_amount
    FROM placed_orders
    WINDOW in_order AS (PARTITION BY uid ORDER BY arrived_at, partition_id, msg_offset)
)
SELECT uid, user_limit, alerted_at, order_count, running_amount
FROM running JOIN limits USING (uid)
WHERE running_amount > user_limit
QUALIFY order_count = min(order_count) OVER (PARTITION BY uid)
