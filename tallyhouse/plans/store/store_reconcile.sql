WITH stored_side AS (
    SELECT uid, buy_time, true AS is_stored,
           CASE WHEN regexp_full_match(price, '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
                     AND regexp_full_match(discount, '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
                THEN TRY_CAST(price AS DECIMAL(28, 2)) - TRY_CAST(discount AS DECIMAL(28, 2))
           END AS amount
    FROM current_rows
    WHERE uid IS NOT NULL AND buy_time IS NOT NULL
),
source_side AS (
    SELECT uid, buy_time, false, amount
    FROM t_user JOIN typed_orders USING (uid)
    WHERE buy_time IN (SELECT buy_time FROM stored_side)
)
SELECT uid, buy_time,
       count(*) FILTER (NOT is_stored) AS source_rows,
       count(*) FILTER (is_stored) AS stored_rows,
       CAST(coalesce(sum(amount) FILTER (NOT is_stored), 0) AS DECIMAL(28, 2)) AS source_amount,
       CAST(coalesce(sum(amount) FILTER (is_stored), 0) AS DECIMAL(28, 2)) AS stored_amount
FROM (FROM stored_side UNION ALL FROM source_side)
GROUP BY uid, buy_time
HAVING source_rows <> stored_rows OR source_amount <> stored_amount
