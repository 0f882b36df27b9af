WITH split AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT
        is_item,
        id,
        width,
        unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split JOIN widths ON width <= len(words)
),
hit_words AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.start, document.start + item.width)) AS word
    FROM windows AS document JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT document.is_item
)
SELECT
    id AS doc_id,
    len(any_value(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hit_words USING (id)
WHERE NOT is_item
GROUP BY id
