SELECT partition_id, msg_offset, uid, price, discount, amount, coalesce(age, 0) AS age,
       uid IS DISTINCT FROM inner_uid AS key_differs
FROM placed_orders LEFT JOIN user_ages USING (uid)
