SELECT from_pid, pid AS to_pid, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_pid) AS move_share,
       avg(pause) AS mean_seconds
FROM (
    SELECT pid, lag(pid) OVER in_order AS from_pid,
           date_diff('second', lag(click_time) OVER in_order, click_time) AS pause
    FROM visitor_clicks
    WINDOW in_order AS (PARTITION BY uid ORDER BY click_time, partition_id, msg_offset)
)
WHERE pause <= 1800
GROUP BY from_pid, pid
