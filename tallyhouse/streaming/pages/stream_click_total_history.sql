SELECT *, CAST(sum(clicks) OVER (PARTITION BY pid ORDER BY interval_start) AS BIGINT) AS running_clicks
FROM (
    SELECT pid, time_bucket(INTERVAL 10 SECONDS, arrived_at) AS interval_start, count(*) AS clicks
    FROM page_clicks
    GROUP BY ALL
)
