SELECT uid, age, sex, active_date, user_limit, buy_time, price, qty, cate_id, discount
FROM t_user JOIN t_order USING (uid)
