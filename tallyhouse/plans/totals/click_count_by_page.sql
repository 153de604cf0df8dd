SELECT split_part(line_text, ',', 3) AS pid, count(*) AS clicks
FROM click_lines
WHERE line_no <> 1 AND pid <> ''
GROUP BY pid
