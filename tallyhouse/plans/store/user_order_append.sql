WITH next_number AS (
    SELECT coalesce(max(TRY_CAST(regexp_extract(rowkey, '-([0-9]{9,18})$', 1) AS BIGINT)) + 1, 0)
    FROM stored_cells
)
SELECT uid || '-' || buy_time || '-'
           || printf('%09d', (FROM next_number) + row_number() OVER (ORDER BY row_index) - 1) AS rowkey,
       uid, age, sex, active_date, user_limit, buy_time, price, qty, cate_id, discount
FROM keyed_pairs ANTI JOIN current_rows USING (uid, buy_time)
