SELECT rowkey, col_family, qualifier,
       arg_max(cell_value, written_at) AS cell_value,
       max(written_at) AS written_at,
       count(*) AS versions
FROM stored_cells
WHERE rowkey >= '0-2024-01-03' AND rowkey < '0-2024-01-10'
GROUP BY rowkey, col_family, qualifier
