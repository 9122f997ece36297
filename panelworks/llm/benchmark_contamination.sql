WITH texts AS (
    SELECT 'document' AS role, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT role, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT role, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY role, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM placed
), windows AS (
    SELECT id, phrase, len(phrase) AS width FROM ahead WHERE role = 'item' AND len(phrase) = least(n_words, 10)
), phrases AS (
    SELECT id, place, phrase, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
    FROM ahead WHERE role = 'document'
), hit AS (
    SELECT p.id, CAST(w.id AS VARCHAR) AS item, unnest(range(p.place, p.place + w.width)) AS place
    FROM phrases p JOIN windows w ON p.width = w.width AND p.phrase[1:p.width] = w.phrase
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item) FILTER (item IS NOT NULL)) AS items
    FROM hit GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE role = 'document'
