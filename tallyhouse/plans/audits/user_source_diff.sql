WITH filed AS (
    SELECT DISTINCT f[1:5] AS fields, true AS in_files FROM accepted_lines WHERE feed = 'user'
),
tabled AS (
    SELECT DISTINCT [uid, coalesce(CAST(age AS VARCHAR), ''), coalesce(sex, ''),
                     coalesce(active_date, ''), coalesce(user_limit, '')] AS fields,
           true AS in_table
    FROM t_user
    WHERE uid IS NOT NULL
)
SELECT fields[1] AS uid,
       CASE WHEN count(in_table) = 0 THEN 'not_in_table'
            WHEN count(in_files) = 0 THEN 'not_in_files'
            ELSE 'different' END AS finding,
       count(*) - count(in_table) AS file_only,
       count(*) - count(in_files) AS table_only,
       count(*) FILTER (in_files AND in_table) AS in_both
FROM filed FULL JOIN tabled USING (fields)
GROUP BY uid
HAVING file_only > 0 OR table_only > 0
