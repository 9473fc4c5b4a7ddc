WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc, doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
        list_transform(range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' '))) END AS shingles
    FROM docs
), members AS MATERIALIZED (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM members a JOIN members b USING (shingle)
    WHERE a.doc <> b.doc AND 10 * least(a.size, b.size) >= 9 * greatest(a.size, b.size)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc, doc_id) AS (
    SELECT doc, doc_id FROM sets
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (doc)
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.doc = sets.doc) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc = sets.doc) AS n_links
FROM sets
