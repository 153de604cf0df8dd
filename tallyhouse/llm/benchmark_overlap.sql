-- Every stretch of a document's words is compared with every window of ten item words.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0),
stretches AS MATERIALIZED (
    SELECT text_no, is_item, id, size, low, array_to_string(words[low : low + size - 1], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS low
        FROM texts, sizes
        WHERE NOT is_item OR size = least(len(words), 10)
    )
),
hits AS (
    SELECT text_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT doc.text_no, item.id::VARCHAR AS item_id, unnest(range(doc.low, doc.low + doc.size)) AS word
        FROM stretches doc JOIN stretches item USING (passage)
        WHERE item.is_item AND NOT doc.is_item
    )
    GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.text_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE NOT is_item
