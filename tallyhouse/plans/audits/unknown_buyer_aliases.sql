WITH known AS (
    SELECT regexp_replace(lower(trim(uid, ' ')), '^0+([0-9])', '\1') AS spelling,
           count(*) AS candidates, min(uid) AS uid, min(age) AS age
    FROM user_ages
    GROUP BY spelling
),
unknown AS (
    SELECT uid, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
    FROM priced_orders
    WHERE uid IS NOT NULL AND NOT is_known
    GROUP BY uid
)
SELECT unknown.*, coalesce(candidates, 0) AS candidates,
       if(candidates = 1, known.uid, NULL) AS likely_uid,
       if(candidates = 1, age, NULL) AS likely_age
FROM unknown
LEFT JOIN known ON spelling = regexp_replace(lower(trim(unknown.uid, ' ')), '^0+([0-9])', '\1')
