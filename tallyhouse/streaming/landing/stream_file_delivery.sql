SELECT 't_' || feed AS topic, file_name,
       count(*) FILTER (is_sent) AS messages,
       count(DISTINCT f[1]) FILTER (is_sent) AS key_count,
       CAST(coalesce(sum(strlen(msg_value)) FILTER (is_sent), 0) AS BIGINT) AS value_bytes,
       max(line_no) FILTER (is_sent) AS last_line_no
FROM (
    SELECT *, NOT is_skipped AND len(f) >= needed AS is_sent,
           CASE feed WHEN 'click' THEN concat_ws(',', f[2], f[3])
                     ELSE concat_ws(',', f[1], f[3], f[6]) END AS msg_value
    FROM split_lines
    WHERE feed <> 'user'
)
GROUP BY feed, file_name
