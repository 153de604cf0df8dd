WITH field_values AS (
    SELECT unnest(['uid', 'buy_time', 'price', 'qty', 'cate_id', 'discount']) AS field_name,
           unnest([uid, buy_time, price, qty, cate_id, discount]) AS field_value,
           unnest([true, buy_date IS NOT NULL, price_value IS NOT NULL,
                   regexp_full_match(qty, '[+-]?[0-9]{1,9}'), true,
                   discount_value IS NOT NULL]) AS is_valid,
           1 AS one
    FROM typed_orders
)
SELECT field_name, count(one) AS row_count,
       count(one) - count(field_value) AS null_count,
       count(*) FILTER (field_value = '') AS empty_count,
       count(*) FILTER (field_value <> '' AND NOT is_valid) AS invalid_count,
       count(DISTINCT field_value) AS distinct_count,
       CAST(max(strlen(field_value)) AS INTEGER) AS max_bytes
FROM (SELECT unnest(['uid', 'buy_time', 'price', 'qty', 'cate_id', 'discount']) AS field_name)
LEFT JOIN field_values USING (field_name)
GROUP BY field_name
