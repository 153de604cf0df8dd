WITH all_puts AS (
    SELECT * REPLACE (uid || '-' || buy_time || unnest([0, 1, 2]) AS rowkey) FROM keyed_pairs
)
SELECT rowkey, uid, age, sex, active_date, user_limit, buy_time, price, qty, cate_id, discount,
       count(*) OVER (PARTITION BY rowkey) AS puts
FROM all_puts
QUALIFY row_index = max(row_index) OVER (PARTITION BY rowkey)
