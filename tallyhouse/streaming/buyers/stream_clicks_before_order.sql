SELECT o.partition_id, o.msg_offset, o.uid, o.amount,
       count(c.click_time) AS clicks, max(c.click_time) AS last_click
FROM placed_orders o
LEFT JOIN visitor_clicks c
    ON c.uid = o.uid AND c.click_time BETWEEN o.arrived_at - INTERVAL 30 MINUTES AND o.arrived_at
GROUP BY ALL
