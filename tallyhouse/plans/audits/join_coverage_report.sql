SELECT uid,
       CASE WHEN user_rows = 0 THEN 'no_user'
            WHEN order_rows = 0 THEN 'no_orders'
            WHEN user_rows > 1 THEN 'multiplied' END AS finding,
       user_rows, order_rows, user_rows * order_rows AS joined_rows, distinct_ages
FROM (
    SELECT uid, count(*) FILTER (is_user) AS user_rows, count(*) FILTER (NOT is_user) AS order_rows,
           count(DISTINCT age) AS distinct_ages
    FROM (SELECT uid, true AS is_user, age FROM t_user UNION ALL SELECT uid, false, NULL FROM t_order)
    WHERE uid IS NOT NULL
    GROUP BY uid
)
WHERE finding IS NOT NULL
