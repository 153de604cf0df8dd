SELECT pid, count(*) AS clicks
FROM page_clicks
JOIN (
    SELECT partition_id, min(msg_offset) AS start_offset
    FROM click_topic
    WHERE arrived_at >= TIMESTAMP '2024-06-08 00:00:00'
    GROUP BY partition_id
) USING (partition_id)
WHERE msg_offset >= start_offset
GROUP BY pid
