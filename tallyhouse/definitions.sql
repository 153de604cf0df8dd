WITH
-- Every line of the three feeds, split into fields without trailing empty ones.
split_lines AS (
    SELECT *,
           feed <> 'user' AND line_no = 1 AS is_skipped,
           CASE WHEN rtrim(line_text, ',') = '' THEN []
                ELSE string_split(rtrim(line_text, ','), ',') END AS f
    FROM (
        SELECT 'user' AS feed, 5 AS needed, file_name, line_no, line_text FROM user_lines
        UNION ALL SELECT 'order', 6, file_name, line_no, line_text FROM order_lines
        UNION ALL SELECT 'click', 3, file_name, line_no, line_text FROM click_lines
    )
),
accepted_lines AS (
    SELECT * FROM split_lines WHERE NOT is_skipped AND len(f) >= needed
),
-- Every message of the two topics, with the values that its fields would have as an order or click.
split_messages AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
                THEN TRY_CAST(f[2] AS DECIMAL(18, 2)) END AS price,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
                THEN TRY_CAST(f[3] AS DECIMAL(18, 2)) END AS discount,
           CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND f[1] >= '0001'
                THEN TRY_CAST(f[1] AS TIMESTAMP) END AS click_time
    FROM (
        SELECT *, string_split(rtrim(msg_value, ','), ',') AS f
        FROM (
            SELECT 't_click' AS topic, * FROM click_topic
            UNION ALL SELECT 't_order', * FROM order_topic
        )
    )
),
page_clicks AS (
    SELECT msg_key AS uid, click_time, f[2] AS pid, arrived_at, partition_id, msg_offset
    FROM split_messages
    WHERE topic = 't_click' AND len(f) >= 2
),
timed_clicks AS (
    SELECT * FROM page_clicks WHERE click_time IS NOT NULL AND pid <> ''
),
visitor_clicks AS (
    SELECT * FROM timed_clicks WHERE uid IS NOT NULL
),
placed_orders AS (
    SELECT msg_key AS uid, f[1] AS inner_uid, price, discount,
           CAST(CAST(price AS DECIMAL(28, 2)) - discount AS DECIMAL(28, 2)) AS amount,
           msg_value, arrived_at, partition_id, msg_offset
    FROM split_messages
    WHERE topic = 't_order' AND price IS NOT NULL AND discount IS NOT NULL
),
user_ages AS (
    SELECT uid, coalesce(min(age), 0) AS age FROM t_user WHERE uid IS NOT NULL GROUP BY uid
),
-- The warehouse's orders with their readable values; an unreadable one is null.
typed_orders AS (
    SELECT *, CAST(price_value - discount_value AS DECIMAL(28, 2)) AS amount
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(price, '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
                    THEN TRY_CAST(price AS DECIMAL(28, 2)) END AS price_value,
               CASE WHEN regexp_full_match(discount, '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
                    THEN TRY_CAST(discount AS DECIMAL(28, 2)) END AS discount_value,
               CASE WHEN regexp_full_match(buy_time, '\d{4}-\d\d-\d\d') AND buy_time >= '0001'
                    THEN TRY_CAST(buy_time AS DATE) END AS buy_date
        FROM t_order
    )
),
priced_orders AS (
    SELECT o.*, coalesce(u.age, 0) AS age, u.uid IS NOT NULL AS is_known
    FROM typed_orders o LEFT JOIN user_ages u ON o.uid = u.uid
    WHERE amount IS NOT NULL
),
joined_pairs AS (
    SELECT uid, age, sex, active_date, user_limit, buy_time, price, qty, cate_id, discount
    FROM t_user JOIN t_order USING (uid)
),
keyed_pairs AS (
    SELECT *, uid || '-' || buy_time || '-' || printf('%09d', row_index) AS rowkey
    FROM (
        SELECT *,
               row_number() OVER (
                   ORDER BY uid, buy_time, age NULLS FIRST, sex NULLS FIRST,
                            active_date NULLS FIRST, user_limit NULLS FIRST, price NULLS FIRST,
                            qty NULLS FIRST, cate_id NULLS FIRST, discount NULLS FIRST
               ) - 1 AS row_index
        FROM joined_pairs
        WHERE buy_time IS NOT NULL
    )
),
current_cells AS (
    SELECT * FROM stored_cells
    QUALIFY written_at = max(written_at) OVER (PARTITION BY rowkey, col_family, qualifier)
),
current_rows AS (
    SELECT rowkey,
           max(cell_value) FILTER (qualifier = 'uid') AS uid,
           max(cell_value) FILTER (qualifier = 'age') AS age,
           max(cell_value) FILTER (qualifier = 'sex') AS sex,
           max(cell_value) FILTER (qualifier = 'active_date') AS active_date,
           max(cell_value) FILTER (qualifier = 'limit') AS user_limit,
           max(cell_value) FILTER (qualifier = 'buy_time') AS buy_time,
           max(cell_value) FILTER (qualifier = 'price') AS price,
           max(cell_value) FILTER (qualifier = 'qty') AS qty,
           max(cell_value) FILTER (qualifier = 'cate_id') AS cate_id,
           max(cell_value) FILTER (qualifier = 'discount') AS discount
    FROM current_cells
    WHERE col_family = 'cf1'
    GROUP BY rowkey
),
-- The stored totals with their value as a number, null if unreadable.
stored_values AS (
    SELECT *,
           CASE WHEN regexp_full_match(result_value, '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
                     AND NOT (starts_with(result_key, 'click+') AND contains(result_value, '.'))
                THEN TRY_CAST(result_value AS DECIMAL(28, 2)) END AS number
    FROM stored_totals
),
-- What each usable message adds to the result table.
additions AS (
    SELECT 'click+' || pid AS result_key, CAST(1 AS DECIMAL(28, 2)) AS number, arrived_at
    FROM page_clicks
    UNION ALL
    SELECT 'buy+' || coalesce(age, 0), amount, arrived_at
    FROM placed_orders LEFT JOIN user_ages USING (uid)
)
