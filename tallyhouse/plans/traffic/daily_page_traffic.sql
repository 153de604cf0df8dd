SELECT pid, click_date, count(*) AS clicks, count(DISTINCT uid) AS visitors,
       count(DISTINCT uid) FILTER (click_date = first_date) AS new_visitors
FROM (
    SELECT pid, uid, CAST(click_time AS DATE) AS click_date,
           CAST(min(click_time) OVER (PARTITION BY pid, uid) AS DATE) AS first_date
    FROM visitor_clicks
)
GROUP BY pid, click_date
