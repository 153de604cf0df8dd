SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, pid) AS INTEGER) AS place,
       pid, count(*) AS clicks
FROM (
    SELECT pid,
           time_bucket(INTERVAL 15 MINUTES, arrived_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM page_clicks
)
GROUP BY window_start, pid
QUALIFY place <= 5
