SELECT cate_id, buy_time, rowkey
FROM current_rows
WHERE cate_id IS NOT NULL AND buy_time IS NOT NULL
