SELECT feed, file_name, count(*) AS line_count,
       count(*) FILTER (is_skipped) AS skipped,
       count(*) FILTER (NOT is_skipped AND len(f) >= needed) AS accepted,
       count(*) FILTER (NOT is_skipped AND len(f) < needed) AS rejected,
       count(*) FILTER (NOT is_skipped AND len(f) > needed) AS overlong,
       bool_or(line_no = 1 AND is_header) AS has_header,
       count(*) FILTER (NOT is_skipped AND is_header) AS stray_headers
FROM (
    SELECT *,
           regexp_replace(line_text, '^\x{FEFF}', '') = CASE feed
               WHEN 'user' THEN 'uid,age,sex,active_date,limit'
               WHEN 'order' THEN 'uid,buy_time,price,qty,cate_id,discount'
               ELSE 'uid,click_time,pid' END AS is_header
    FROM split_lines
)
GROUP BY feed, file_name
