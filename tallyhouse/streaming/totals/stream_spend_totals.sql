SELECT result_key, CAST(coalesce(sum(number), 0) AS DECIMAL(28, 2)) AS amount
FROM (FROM additions UNION ALL BY NAME FROM stored_values)
WHERE starts_with(result_key, 'buy+')
GROUP BY result_key
