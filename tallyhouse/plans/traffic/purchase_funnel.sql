WITH stage_1 AS (
    SELECT DISTINCT uid, click_time AS began FROM visitor_clicks WHERE pid = 'p1'
),
stage_2 AS (
    SELECT uid, began, min(click_time) AS reached FROM stage_1 JOIN visitor_clicks USING (uid)
    WHERE pid = 'p2' AND click_time > began AND click_time <= began + INTERVAL 60 MINUTE
    GROUP BY uid, began
),
stage_3 AS (
    SELECT uid, began, min(click_time) AS reached FROM stage_2 s JOIN visitor_clicks USING (uid)
    WHERE pid = 'p6' AND click_time > s.reached AND click_time <= began + INTERVAL 60 MINUTE
    GROUP BY uid, began
),
stage_4 AS (
    SELECT DISTINCT uid, began FROM stage_3 JOIN placed_orders USING (uid)
    WHERE arrived_at > reached AND arrived_at <= began + INTERVAL 60 MINUTE
),
days AS (
    SELECT CAST(began AS DATE) AS start_date,
           [count(DISTINCT a.uid), count(DISTINCT b.uid), count(DISTINCT c.uid),
            count(DISTINCT d.uid)] AS users
    FROM stage_1 a
    LEFT JOIN stage_2 b USING (uid, began)
    LEFT JOIN stage_3 c USING (uid, began)
    LEFT JOIN stage_4 d USING (uid, began)
    GROUP BY start_date
)
SELECT start_date, unnest([1, 2, 3, 4]) AS stage_no, unnest(users) AS users FROM days
