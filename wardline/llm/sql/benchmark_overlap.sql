WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), false, text FROM benchmark
), worded AS (
    SELECT *, len(words) AS n_words, row_number() OVER () AS row_no
    FROM (
        SELECT *, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM texts
    )
), widths AS (
    SELECT DISTINCT least(n_words, 10) AS width FROM worded WHERE NOT is_document AND n_words > 0
), windows AS (
    SELECT row_no, item_id, is_document, width, unnest(starts) AS start,
           unnest([array_to_string(words[s:s + width - 1], ' ') FOR s IN starts]) AS passage
    FROM (SELECT *, range(1, n_words - width + 2) AS starts FROM worded, widths)
    WHERE is_document OR width = least(n_words, 10)
), found AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT seen.row_no, item.item_id, unnest(range(seen.start, seen.start + seen.width)) AS word_no
        FROM windows AS seen JOIN windows AS item USING (passage)
        WHERE seen.is_document AND NOT item.is_document
    )
    GROUP BY row_no
)
SELECT doc_id, n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (row_no)
WHERE is_document
