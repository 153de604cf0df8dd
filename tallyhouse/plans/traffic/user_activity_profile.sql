SELECT uid, count(age) > 0 AS is_known, coalesce(min(age), 0) AS age,
       count(pid) AS clicks, count(DISTINCT pid) AS page_count, max(click_time) AS last_click,
       count(amount) AS order_count, count(DISTINCT cate_id) AS category_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount
FROM (
    SELECT uid, age FROM user_ages
    UNION ALL BY NAME SELECT uid, pid, click_time FROM visitor_clicks
    UNION ALL BY NAME SELECT uid, cate_id, amount FROM priced_orders WHERE uid IS NOT NULL
)
GROUP BY uid
