WITH days AS (
    SELECT result_key, CAST(arrived_at AS DATE) AS arrival_date, count(*) AS messages,
           CAST(sum(number) AS DECIMAL(28, 2)) AS delta
    FROM additions
    GROUP BY ALL
)
SELECT days.*,
       CAST(coalesce(opening, 0) + sum(delta) OVER (PARTITION BY result_key ORDER BY arrival_date)
            AS DECIMAL(28, 2)) AS closing_total
FROM days
LEFT JOIN (SELECT result_key, sum(number) AS opening FROM stored_values GROUP BY result_key)
USING (result_key)
