SELECT pid, date_trunc('hour', click_time) AS hour_start, count(*) AS clicks,
       count(*) FILTER (arrived_at > date_trunc('hour', click_time) + INTERVAL 70 MINUTES) AS late_clicks
FROM timed_clicks
GROUP BY ALL
