SELECT 't_click' AS topic, f[1] AS msg_key, f[2] || ',' || f[3] AS msg_value
FROM accepted_lines
WHERE feed = 'click'
UNION ALL
SELECT 't_order', f[1], f[1] || ',' || f[3] || ',' || f[6]
FROM accepted_lines
WHERE feed = 'order'
