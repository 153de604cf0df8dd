WITH RECURSIVE holdings AS (
    SELECT DISTINCT uid, cate_id FROM t_order WHERE uid IS NOT NULL AND cate_id IS NOT NULL
),
all_buyers AS (
    SELECT count(DISTINCT uid) FROM holdings
),
held(categories, holders) AS (
    SELECT [cate_id], list(uid)
    FROM holdings
    GROUP BY cate_id
    HAVING count(*) >= 20 AND 50 * count(*) >= (FROM all_buyers)
    UNION ALL
    SELECT list_append(categories, cate_id), list(uid)
    FROM (SELECT categories, unnest(holders) AS uid FROM held) JOIN holdings USING (uid)
    WHERE cate_id > categories[-1]
    GROUP BY categories, cate_id
    HAVING count(*) >= 20 AND 50 * count(*) >= (FROM all_buyers)
)
SELECT categories, CAST(len(categories) AS INTEGER) AS set_size, len(holders) AS buyers,
       len(holders) / (FROM all_buyers) AS support
FROM held
