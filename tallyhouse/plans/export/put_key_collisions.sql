SELECT uid || '-' || buy_time AS key_prefix,
       CAST(sum(copies) AS BIGINT) AS pairs,
       count(*) AS distinct_pairs,
       CAST(sum(copies) - 1 AS BIGINT) AS lost_rows
FROM (SELECT *, count(*) AS copies FROM joined_pairs WHERE buy_time IS NOT NULL GROUP BY ALL)
GROUP BY key_prefix
HAVING sum(copies) > 1
