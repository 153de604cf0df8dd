SELECT file_name, line_no, f[1] AS uid,
       CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d') AND f[2] >= '0001'
            THEN TRY_CAST(f[2] AS DATE) END AS buy_date,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
            THEN TRY_CAST(f[3] AS DECIMAL(18, 2)) END AS price,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]{1,9}') THEN TRY_CAST(f[4] AS INTEGER) END AS qty,
       f[5] AS cate_id,
       CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
            THEN TRY_CAST(f[6] AS DECIMAL(18, 2)) END AS discount,
       CAST(CAST(price AS DECIMAL(28, 2)) - discount AS DECIMAL(28, 2)) AS amount
FROM accepted_lines
WHERE feed = 'order'
