SELECT topic, partition_id, msg_offset, msg_key, msg_value,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN len(f) < CASE topic WHEN 't_click' THEN 2 ELSE 3 END THEN 'too_few_fields'
            WHEN topic = 't_order' AND price IS NULL THEN 'bad_price'
            WHEN topic = 't_order' AND discount IS NULL THEN 'bad_discount' END AS reason
FROM split_messages
WHERE reason IS NOT NULL
