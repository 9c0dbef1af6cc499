WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
        unnest(list_transform(range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS phrase
    FROM split
    WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT id AS doc_id, unnest(range(len(words) - size + 1)) AS start,
        unnest(list_transform(range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS phrase
    FROM split JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
