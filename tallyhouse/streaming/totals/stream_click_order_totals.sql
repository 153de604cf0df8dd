SELECT result_key,
       CASE WHEN starts_with(result_key, 'click+') THEN CAST(CAST(sum(number) AS HUGEINT) AS VARCHAR)
            ELSE CAST(sum(number) AS VARCHAR) END AS result_value
FROM (
    FROM additions
    UNION ALL BY NAME SELECT result_key, coalesce(number, 0) AS number FROM stored_values
)
WHERE starts_with(result_key, 'click+') OR starts_with(result_key, 'buy+')
GROUP BY result_key
