WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT serial, unnest(
        [words[start : start + 3] FOR start IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY serial) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.serial AS one, b.serial AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.serial, b.serial, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(serial, other) AS (
    SELECT serial, serial FROM worded
    UNION SELECT serial, links.other FROM reached JOIN links ON reached.other = links.one
), components AS (
    SELECT reached.serial, min(doc_id) AS component_id, count(*) AS component_size
    FROM reached JOIN worded ON other = worded.serial
    GROUP BY reached.serial
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, component_size
FROM worded
JOIN components USING (serial)
LEFT JOIN (SELECT DISTINCT serial, size FROM sized) USING (serial)
