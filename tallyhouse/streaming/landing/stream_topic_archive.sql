SELECT topic, CAST(arrived_at AS DATE) AS arrival_date, partition_id, count(*) AS messages,
       count(*) - count(msg_value) AS null_values,
       CAST(coalesce(sum(strlen(msg_value)), 0) AS BIGINT) AS value_bytes,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset
FROM split_messages
GROUP BY ALL
