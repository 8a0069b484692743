WITH RECURSIVE texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), shingles AS (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER onward AS shingle
    FROM words
    WINDOW onward AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR place + 4 <= n_words
), sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), intersections AS (
    SELECT one.row_no, other.row_no AS other_no, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT intersections.row_no, other_no
    FROM intersections JOIN sizes AS one USING (row_no) JOIN sizes AS other ON other.row_no = other_no
    WHERE 100 * shared >= 85 * (one.size + other.size - shared)
), reached AS (
    SELECT row_no, doc_id AS reached_id FROM texts
    UNION
    SELECT other_no, reached_id FROM reached JOIN links USING (row_no)
), components AS (
    SELECT row_no, min(reached_id) AS component_id FROM reached GROUP BY row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN components USING (row_no) LEFT JOIN sizes USING (row_no)
