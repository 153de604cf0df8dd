SELECT *, clicks / sum(clicks) OVER (PARTITION BY pid) AS page_share,
       page_share / (sum(clicks) OVER (PARTITION BY age) / sum(clicks) OVER ()) AS affinity
FROM (
    SELECT pid, coalesce(age, 0) AS age, count(*) AS clicks, count(DISTINCT uid) AS visitors
    FROM visitor_clicks LEFT JOIN user_ages USING (uid)
    GROUP BY ALL
)
