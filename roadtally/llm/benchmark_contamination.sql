WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest(
        [words[start : start + 9] FOR start IN range(1, greatest(len(words) - 8, 2))]
    ) AS ngram
    FROM worded WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT serial, unnest(range(1, len(words) - width + 2)) AS start, unnest(
        [words[place : place + width - 1] FOR place IN range(1, len(words) - width + 2)]
    ) AS ngram
    FROM worded, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT serial, count(DISTINCT place) AS n_hit, list(DISTINCT item_id::VARCHAR) AS item_ids
    FROM (
        SELECT serial, item_id, unnest(range(start, start + width)) AS place
        FROM document_windows JOIN item_windows USING (ngram)
    )
    GROUP BY serial
)
SELECT id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(list_count(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(item_ids), ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (serial)
WHERE NOT is_item
