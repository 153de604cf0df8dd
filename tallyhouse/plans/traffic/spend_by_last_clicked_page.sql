SELECT CASE WHEN c.click_time >= o.arrived_at - INTERVAL 24 HOURS THEN c.pid END AS pid,
       count(*) AS order_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM placed_orders o
ASOF LEFT JOIN (SELECT uid, click_time, min(pid) AS pid FROM visitor_clicks GROUP BY ALL) c
    ON o.uid = c.uid AND o.arrived_at >= c.click_time
GROUP BY 1
