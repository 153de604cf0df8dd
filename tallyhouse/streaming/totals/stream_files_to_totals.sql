SELECT 'click+' || f[3] AS result_key, CAST(count(*) AS VARCHAR) AS result_value
FROM accepted_lines
WHERE feed = 'click' AND f[3] <> ''
GROUP BY 1
UNION ALL
SELECT 'buy+' || coalesce(age, 0),
       CAST(sum(TRY_CAST(f[3] AS DECIMAL(28, 2)) - TRY_CAST(f[6] AS DECIMAL(28, 2))) AS VARCHAR)
FROM accepted_lines LEFT JOIN user_ages ON f[1] = uid
WHERE feed = 'order'
  AND regexp_full_match(f[3], '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
  AND regexp_full_match(f[6], '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
GROUP BY 1
