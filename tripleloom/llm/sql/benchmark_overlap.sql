WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id, width, array_to_string(words[i : i + width - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS i
          FROM texts WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS i,
           unnest([array_to_string(words[j : j + width - 1], ' ')
                   FOR j IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT d.id, w.id::VARCHAR AS item, unnest(range(d.i, d.i + d.width)) AS word
          FROM document_windows d JOIN item_windows w USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
