SELECT uid, age, sex, active_date, user_limit, update_id
FROM user_updates
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY changed_at DESC, update_id DESC) = 1
        AND NOT is_deleted
UNION ALL
SELECT uid, age, sex, active_date, user_limit, NULL
FROM t_user ANTI JOIN user_updates USING (uid)
WHERE uid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY uid
    ORDER BY age NULLS LAST, sex NULLS LAST, active_date NULLS LAST, user_limit NULLS LAST
) = 1
