WITH numbered AS (
    SELECT u.f[1:5] || o.f[2:6] AS cell_values,
           row_number() OVER (
               ORDER BY u.f[1], o.f[2], u.f[2], u.f[3], u.f[4], u.f[5], o.f[3], o.f[4], o.f[5], o.f[6]
           ) - 1 AS row_index
    FROM accepted_lines u JOIN accepted_lines o ON u.f[1] = o.f[1]
    WHERE u.feed = 'user' AND o.feed = 'order'
)
SELECT cell_values[1] || '-' || cell_values[6] || '-' || printf('%09d', row_index) AS rowkey,
       'cf1' AS col_family,
       unnest(['uid', 'age', 'sex', 'active_date', 'limit',
               'buy_time', 'price', 'qty', 'cate_id', 'discount']) AS qualifier,
       unnest(cell_values) AS cell_value
FROM numbered
