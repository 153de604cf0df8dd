SELECT result_key,
       CASE WHEN starts_with(result_key, 'click+') THEN 'click'
            WHEN starts_with(result_key, 'buy+') THEN 'buy'
            ELSE 'other' END AS kind,
       CASE kind WHEN 'click' THEN substr(result_key, 7) WHEN 'buy' THEN substr(result_key, 5)
       END AS subject,
       count(*) AS stored_rows,
       count(*) - count(number) AS unreadable,
       CAST(sum(number) AS DECIMAL(28, 2)) AS total
FROM stored_values
GROUP BY result_key
