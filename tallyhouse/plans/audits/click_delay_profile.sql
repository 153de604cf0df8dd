SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS clicks,
       count(*) FILTER (click_time IS NULL) AS untimed,
       count(*) FILTER (click_time > arrived_at) AS ahead_of_time,
       count(*) FILTER (arrived_at > click_time + INTERVAL 10 SECOND) AS late_10s,
       count(*) FILTER (arrived_at > click_time + INTERVAL 1 MINUTE) AS late_1m,
       count(*) FILTER (arrived_at > click_time + INTERVAL 10 MINUTE) AS late_10m,
       count(*) FILTER (arrived_at > click_time + INTERVAL 1 HOUR) AS late_1h,
       count(*) FILTER (arrived_at > click_time + INTERVAL 1 DAY) AS late_1d
FROM page_clicks
GROUP BY arrival_date
