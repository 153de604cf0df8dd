SELECT row_index, rowkey, uid, age, sex, active_date, user_limit,
       buy_time, price, qty, cate_id, discount
FROM keyed_pairs
