SELECT feed, file_name, line_no, line_text, CAST(len(f) AS INTEGER) AS field_count,
       CASE WHEN len(f) = 0 THEN 'blank'
            WHEN len(f) < needed THEN 'too_few_fields'
            WHEN feed = 'order' AND NOT (
                regexp_full_match(f[3], '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
                AND regexp_full_match(f[6], '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
            ) THEN 'bad_amount' END AS reason
FROM split_lines
WHERE NOT is_skipped AND reason IS NOT NULL
