-- Every window of 200 bytes is counted. What stays are the gaps before each repeated one and the end.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
),
windows AS MATERIALIZED (
    SELECT text_no, place, md5_number(bytes[place : place + 199]) AS content
    FROM (SELECT *, unnest(range(1, octet_length(bytes) - 198)) AS place FROM texts)
),
stops AS (
    SELECT text_no, place, true AS is_repeat
    FROM windows
    WHERE content IN (SELECT content FROM windows GROUP BY content HAVING count(*) > 1)
    UNION ALL SELECT text_no, octet_length(bytes) + 1, false FROM texts
),
gaps AS (SELECT *, lag(place + 200, 1, 1) OVER (PARTITION BY text_no ORDER BY place) AS low FROM stops),
kept AS (
    SELECT text_no,
           count(*) FILTER (is_repeat AND (place > low OR place = 1)) AS n_spans,
           unhex(string_agg(if(place > low, hex(bytes[low : place - 1]), ''), '' ORDER BY place)) AS rest
    FROM gaps JOIN texts USING (text_no)
    GROUP BY text_no
)
SELECT doc_id, octet_length(bytes) AS n_bytes, octet_length(bytes) - octet_length(rest) AS n_removed,
       n_spans, sha256(rest) AS kept_sha256
FROM texts JOIN kept USING (text_no)
