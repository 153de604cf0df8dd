WITH changed AS (
    SELECT r.rowkey, u.*
    FROM current_rows r
    JOIN (
        SELECT * FROM user_updates
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY changed_at DESC, update_id DESC) = 1
    ) u USING (uid)
),
set_cells AS (
    SELECT rowkey, 'cf1' AS col_family,
           unnest(['age', 'sex', 'active_date', 'limit']) AS qualifier,
           unnest([CAST(age AS VARCHAR), sex, active_date, user_limit]) AS cell_value
    FROM changed
    WHERE NOT is_deleted
)
SELECT rowkey, col_family, qualifier, cell_value
FROM current_cells ANTI JOIN set_cells USING (rowkey, col_family, qualifier)
WHERE rowkey NOT IN (SELECT rowkey FROM changed WHERE is_deleted)
UNION ALL
SELECT * FROM set_cells WHERE cell_value IS NOT NULL
