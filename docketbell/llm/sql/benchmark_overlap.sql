WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT DISTINCT item,
        unnest(list_transform(range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS run
    FROM items WHERE width > 0
), runs AS (
    SELECT doc, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest(list_transform(range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS run
    FROM docs JOIN (SELECT DISTINCT width FROM items WHERE width > 0) ON width <= len(words)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list(DISTINCT item ORDER BY item) AS found
    FROM (SELECT doc, item, unnest(range(first_word, first_word + width)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
