WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::TEXT, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(10, len(words)) AS width,
           unnest([words[i + 1:i + least(10, len(words))] FOR i IN range(greatest(1, len(words) - 9))]) AS passage
    FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), places AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, list_sort(list_distinct(flatten(list(range(start, start + width))))) AS hit,
           list_sort(list(DISTINCT item_id)) AS items
    FROM places JOIN windows USING (passage) GROUP BY doc_id
), found AS (
    SELECT doc_id, len(words) AS n_words, coalesce(hit, []) AS hit, coalesce(items, []) AS items
    FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
)
SELECT doc_id, n_words, len(hit) AS n_hit, len(items) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, len(hit) > 0 AS contaminated,
       to_json([{'start': span[1], 'end': span[2] + 1} FOR span IN list_zip(
           [i FOR i IN hit IF NOT list_contains(hit, i - 1)], [i FOR i IN hit IF NOT list_contains(hit, i + 1)]
       )])::TEXT AS hit_spans
FROM found
