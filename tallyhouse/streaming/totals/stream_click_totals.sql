SELECT result_key, CAST(coalesce(sum(number), 0) AS BIGINT) AS clicks
FROM (FROM additions UNION ALL BY NAME FROM stored_values)
WHERE starts_with(result_key, 'click+')
GROUP BY result_key
