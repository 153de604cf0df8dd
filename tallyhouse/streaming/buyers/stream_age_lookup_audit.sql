SELECT date_trunc('hour', arrived_at) AS hour_start,
       CASE WHEN uid IS NULL THEN 'no_key'
            WHEN ages IS NULL THEN 'no_user'
            WHEN ages = 0 THEN 'no_age'
            WHEN ages > 1 THEN 'ambiguous'
            ELSE 'found' END AS outcome,
       count(*) AS order_count,
       count(DISTINCT uid) AS buyers,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM placed_orders
LEFT JOIN (SELECT uid, count(DISTINCT age) AS ages FROM t_user GROUP BY uid) USING (uid)
GROUP BY hour_start, outcome
