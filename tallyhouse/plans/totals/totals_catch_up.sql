SELECT result_key,
       CASE WHEN old_total IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       CAST(old_total AS DECIMAL(28, 2)) AS old_total,
       CAST(delta AS DECIMAL(28, 2)) AS delta,
       CAST(delta + coalesce(old_total, 0) AS DECIMAL(28, 2)) AS new_total
FROM (SELECT result_key, sum(number) AS delta FROM additions GROUP BY result_key)
LEFT JOIN (
    SELECT result_key, coalesce(sum(number), 0) AS old_total FROM stored_values GROUP BY result_key
) USING (result_key)
