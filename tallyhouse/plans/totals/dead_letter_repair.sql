WITH letters AS (
    SELECT topic, partition_id, msg_offset, msg_key, msg_value,
           CASE WHEN msg_value IS NULL THEN 'null_value'
                WHEN len(f) < if(topic = 't_click', 2, 3) THEN 'too_few_fields'
                WHEN topic = 't_order' AND price IS NULL THEN 'bad_price'
                WHEN topic = 't_order' AND discount IS NULL THEN 'bad_discount' END AS reason,
           if(contains(msg_value, ','), msg_value, replace(msg_value, chr(9), ',')) AS separated,
           trim(split_part(separated, ',', 2), ' ¥') AS new_price,
           trim(split_part(separated, ',', 3), ' ¥') AS new_discount
    FROM split_messages
)
SELECT topic, partition_id, msg_offset, msg_key, msg_value, reason,
       CASE WHEN topic = 't_click' AND contains(rtrim(separated, ','), ',') THEN separated
            WHEN topic = 't_order' AND len(string_split(separated, ',')) = 3
                 AND regexp_full_match(new_price, '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
                 AND regexp_full_match(new_discount, '[+-]?[0-9]{1,16}([.][0-9]{1,2})?')
            THEN split_part(separated, ',', 1) || ',' || new_price || ',' || new_discount
       END AS repaired_value
FROM letters
WHERE reason IS NOT NULL
