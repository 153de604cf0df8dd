WITH states AS (
    SELECT uid, changed_at, update_id,
           if(is_deleted, NULL, struct_pack(age, sex, active_date, user_limit)) AS details
    FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY uid, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT uid, NULL, NULL, struct_pack(age, sex, active_date, user_limit)
    FROM t_user
    WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY age, sex, active_date, user_limit) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY details IS DISTINCT FROM
            lag(details) OVER (PARTITION BY uid ORDER BY changed_at NULLS FIRST)
)
SELECT uid, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY uid ORDER BY changed_at NULLS FIRST) AS valid_to,
       details.age, details.sex, details.active_date, details.user_limit, update_id
FROM changes
QUALIFY details IS NOT NULL
