WITH marked AS (
    SELECT uid, click_time, pid, row_number() OVER in_order AS click_no,
           coalesce(click_time > lag(click_time) OVER in_order + INTERVAL 30 MINUTES, true) AS opens
    FROM visitor_clicks
    WINDOW in_order AS (PARTITION BY uid ORDER BY click_time, partition_id, msg_offset)
)
SELECT uid, min(click_time) AS session_start, max(click_time) AS session_end, count(*) AS clicks,
       arg_min(pid, click_no) AS entry_pid, arg_max(pid, click_no) AS exit_pid
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY uid ORDER BY click_no) AS session_no FROM marked)
GROUP BY uid, session_no
