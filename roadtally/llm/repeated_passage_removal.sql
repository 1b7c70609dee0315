WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT serial, doc_id, unnest(range(1, len(words) - 48)) AS start, unnest(
        [array_to_string(words[place : place + 49], ' ') FOR place IN range(1, len(words) - 48)]
    ) AS passage
    FROM worded
), repeats AS (
    SELECT serial, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT serial, unnest(range(start, start + 50)) AS place FROM repeats
), kept AS (
    SELECT serial, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    ANTI JOIN removed USING (serial, place)
    GROUP BY serial
)
SELECT doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (serial)
