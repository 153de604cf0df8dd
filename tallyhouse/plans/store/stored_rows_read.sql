SELECT *
FROM current_rows
WHERE coalesce(uid, age, sex, active_date, user_limit,
               buy_time, price, qty, cate_id, discount) IS NOT NULL
