SELECT file_name, line_no, f[1] AS uid,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]{1,9}') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
       f[3] AS sex,
       CASE WHEN regexp_full_match(f[4], '\d{4}-\d\d-\d\d') AND f[4] >= '0001'
            THEN TRY_CAST(f[4] AS DATE) END AS active_date,
       CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
            THEN TRY_CAST(f[5] AS DECIMAL(18, 2)) END AS user_limit
FROM accepted_lines
WHERE feed = 'user'
