WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (
        SELECT uid, CAST(date_trunc('month', min(TRY_CAST(active_date AS DATE))) AS DATE) AS cohort_month
        FROM t_user
        WHERE uid IS NOT NULL
          AND regexp_full_match(active_date, '\d{4}-\d\d-\d\d') AND active_date >= '0001'
        GROUP BY uid
    )
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, buy_date) AS INTEGER) AS months_since,
       cohort_users, count(DISTINCT uid) AS buyers, count(DISTINCT uid) / cohort_users AS retention
FROM members JOIN typed_orders USING (uid)
WHERE buy_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_users
