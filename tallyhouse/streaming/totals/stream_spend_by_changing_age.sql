WITH changes AS (
    SELECT uid, changed_at, CASE WHEN is_deleted THEN 0 ELSE coalesce(age, 0) END AS age
    FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY uid, changed_at ORDER BY update_id DESC) = 1
)
SELECT coalesce(c.age, u.age, 0) AS age, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM placed_orders o
ASOF LEFT JOIN changes c ON o.uid = c.uid AND o.arrived_at >= c.changed_at
LEFT JOIN user_ages u ON o.uid = u.uid
GROUP BY 1
