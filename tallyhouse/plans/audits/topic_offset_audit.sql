SELECT topic, partition_id, count(*) AS messages,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gaps,
       CAST(coalesce(sum(step - 1), 0) AS BIGINT) AS missing_offsets,
       coalesce(max(step - 1), 0) AS longest_gap,
       count(*) FILTER (steps_back) AS time_reversals
FROM (
    SELECT topic, partition_id, msg_offset,
           msg_offset - lag(msg_offset) OVER in_order AS step,
           arrived_at < lag(arrived_at) OVER in_order AS steps_back
    FROM split_messages
    WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
GROUP BY topic, partition_id
