WITH marked AS (
    SELECT *,
           coalesce(click_time > lag(click_time) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM visitor_clicks
    WINDOW in_order AS (PARTITION BY uid ORDER BY click_time, partition_id, msg_offset)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS visit
    FROM marked
    WINDOW in_order AS (PARTITION BY uid ORDER BY click_time, partition_id, msg_offset)
),
visits AS (
    SELECT uid, visit, min(click_time) AS began, max(click_time) + INTERVAL 30 MINUTE AS timeout,
           max(pid) FILTER (opens) AS entry_pid, count(*) AS clicks
    FROM numbered
    GROUP BY uid, visit
),
outcomes AS (
    SELECT entry_pid, clicks, count(amount) AS order_count, sum(amount) AS amount
    FROM visits v
    LEFT JOIN placed_orders o ON o.uid = v.uid AND o.arrived_at BETWEEN began AND timeout
    GROUP BY v.uid, visit, entry_pid, clicks
)
SELECT entry_pid, count(*) AS visits, count(*) FILTER (clicks = 1) AS bounces,
       count(*) FILTER (order_count > 0) AS buying_visits,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount,
       count(*) FILTER (order_count > 0) / count(*) AS conversion
FROM outcomes
GROUP BY entry_pid
