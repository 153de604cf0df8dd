SELECT file_name, line_no, f[1] AS uid,
       CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND f[2] >= '0001'
            THEN TRY_CAST(f[2] AS TIMESTAMP) END AS click_time,
       f[3] AS pid
FROM accepted_lines
WHERE feed = 'click'
