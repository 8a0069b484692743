WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, if(place + 34 <= n_words, string_agg(word, ' ') OVER onward, NULL) AS run
    FROM words
    WINDOW onward AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT row_no, place, word, count(run) OVER (PARTITION BY run) > 1 AS is_repeated FROM windows
), remaining AS (
    SELECT row_no, place, word FROM counted
    QUALIFY NOT bool_or(is_repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM remaining GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
