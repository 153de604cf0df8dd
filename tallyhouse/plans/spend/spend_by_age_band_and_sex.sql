WITH profiles AS (
    SELECT uid, age, upper(trim(sex, ' ')) AS sex
    FROM t_user
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY age NULLS LAST, t_user.sex NULLS LAST) = 1
),
classified AS (
    SELECT o.uid, amount,
           CASE WHEN p.age > 0 THEN CAST(p.age // 10 * 10 AS VARCHAR) ELSE 'unknown' END AS band,
           CASE WHEN p.sex IN ('F', 'M') THEN p.sex ELSE 'unknown' END AS known_sex
    FROM priced_orders o LEFT JOIN profiles p ON o.uid = p.uid
)
SELECT coalesce(band, 'all') AS age_band, coalesce(known_sex, 'all') AS sex,
       count(*) AS order_count, count(DISTINCT uid) AS buyers,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM classified
GROUP BY CUBE (band, known_sex)
HAVING count(*) > 0
