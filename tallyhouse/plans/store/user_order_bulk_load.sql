WITH loaded AS (
    SELECT *
    FROM (
        SELECT rowkey, 'cf1' AS col_family,
               unnest(['uid', 'age', 'sex', 'active_date', 'limit',
                       'buy_time', 'price', 'qty', 'cate_id', 'discount']) AS qualifier,
               unnest([uid, CAST(age AS VARCHAR), sex, active_date, user_limit,
                       buy_time, price, qty, cate_id, discount]) AS cell_value
        FROM keyed_pairs
    )
    WHERE cell_value IS NOT NULL
)
SELECT rowkey, col_family, qualifier,
       coalesce(loaded.cell_value, current_cells.cell_value) AS cell_value,
       loaded.cell_value IS NOT NULL AS is_loaded
FROM loaded FULL JOIN current_cells USING (rowkey, col_family, qualifier)
