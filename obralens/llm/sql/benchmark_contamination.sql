WITH split AS (
    SELECT doc_id, item_id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
items AS (
    SELECT *, least(len(words), 10) AS width FROM split WHERE doc_id IS NULL AND len(words) > 0
),
windows AS (
    SELECT doc_id, item_id, width, unnest([
        {'start': i, 'content': array_to_string(words[i:i + width - 1], ' ')}
        FOR i IN generate_series(1, len(words) - width + 1)
    ], recursive := true)
    FROM (FROM items
          UNION ALL FROM split, (SELECT DISTINCT width FROM items) WHERE doc_id IS NOT NULL)
),
hits AS (
    SELECT d.doc_id, i.item_id::TEXT AS item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (content)
    WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
           AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
