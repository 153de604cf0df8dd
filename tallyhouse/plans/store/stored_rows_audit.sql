WITH contents AS (
    SELECT rowkey,
           ['active_date', 'age', 'buy_time', 'cate_id', 'discount',
            'limit', 'price', 'qty', 'sex', 'uid'] AS expected,
           coalesce(list(qualifier) FILTER (col_family = 'cf1'), []) AS present,
           count(*) AS cells
    FROM current_cells
    GROUP BY rowkey
),
judged AS (
    SELECT rowkey, cells,
           [name FOR name IN expected IF NOT list_contains(present, name)] AS missing,
           uid || '-' || buy_time AS prefix
    FROM contents LEFT JOIN current_rows USING (rowkey)
)
SELECT rowkey,
       coalesce(array_to_string(missing, ','), '') AS missing_fields,
       cells - (10 - len(missing)) AS foreign_cells,
       coalesce(starts_with(rowkey, prefix)
                AND regexp_full_match(substr(rowkey, length(prefix) + 1), '-[0-9]{9,}|[0-9]{1,3}'),
                false) AS key_matches
FROM judged
WHERE missing_fields <> '' OR foreign_cells > 0 OR NOT key_matches
