WITH erased AS (
    SELECT coalesce(list(uid), []) AS uids FROM (
        SELECT uid FROM user_updates GROUP BY uid
        HAVING last(is_deleted ORDER BY changed_at, update_id)
    )
),
row_owners AS (
    SELECT rowkey, list(cell_value) FILTER (col_family = 'cf1' AND qualifier = 'uid') AS by_cell,
           string_split_regex(rowkey, '-[0-9]{4}-[0-9]{2}-[0-9]{2}') AS around_dates
    FROM stored_cells GROUP BY rowkey
),
mentions AS (
    SELECT 't_user' AS table_name, [uid] AS named FROM t_user
    UNION ALL SELECT 't_order', [uid] FROM t_order
    UNION ALL SELECT 'user_updates', [CASE WHEN NOT is_deleted THEN uid END] FROM user_updates
    UNION ALL SELECT feed || '_lines', [regexp_extract(line_text, '^[^,\t]*')] FROM split_lines
    UNION ALL SELECT 'click_topic', [msg_key] FROM click_topic
    UNION ALL SELECT 'order_topic', [msg_key, regexp_extract(msg_value, '^[^,\t]*')]
    FROM order_topic
    UNION ALL
    SELECT 'stored_cells',
           list_append(by_cell, CASE WHEN len(around_dates) > 1 THEN around_dates[1] END)
    FROM stored_cells JOIN row_owners USING (rowkey)
),
judged AS (
    SELECT table_name, list_filter(named, lambda uid: list_contains(uids, uid)) AS found
    FROM mentions, erased
)
SELECT table_name,
       count(*) FILTER (len(found) > 0) AS rows_erased,
       count(*) FILTER (len(found) = 0) AS rows_kept,
       coalesce(len(list_distinct(flatten(list(found)))), 0) AS users_erased
FROM unnest([
    't_user', 't_order', 'user_updates', 'user_lines', 'order_lines', 'click_lines',
    'click_topic', 'order_topic', 'stored_cells'
]) AS tables(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
