SELECT coalesce(age, 0) AS age,
       count(*) FILTER (NOT is_resend) AS order_count,
       CAST(sum(o.amount) FILTER (NOT is_resend) AS DECIMAL(28, 2)) AS amount,
       count(*) FILTER (is_resend) AS resends,
       CAST(coalesce(sum(o.amount) FILTER (is_resend), 0) AS DECIMAL(28, 2)) AS resent_amount
FROM (
    SELECT uid, amount,
           coalesce(arrived_at <= lag(arrived_at) OVER in_order + INTERVAL 60 SECONDS, false) AS is_resend
    FROM placed_orders
    WINDOW in_order AS (PARTITION BY uid, msg_value ORDER BY arrived_at, partition_id, msg_offset)
) o
LEFT JOIN user_ages USING (uid)
GROUP BY 1
