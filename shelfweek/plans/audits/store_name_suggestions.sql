-- Compares every pair. DuckDB counts edits in bytes, so each pair is first spelt in one-byte letters.
WITH names AS (
    SELECT DISTINCT country, sub_chain, store_name, false AS is_listed
    FROM sellout_feed ANTI JOIN store_listing USING (country, store_name)
    UNION
    SELECT country, sub_chain, store_name, true FROM store_listing
), folded AS (
    SELECT *, regexp_replace(trim(translate(lower(store_name), 'áéíóúüñ', 'aeiouun'), ' '), ' +', ' ', 'g') AS text
    FROM names
    WHERE sub_chain IS NOT NULL AND store_name IS NOT NULL
), pairs AS (
    SELECT
        country, sub_chain, fed.store_name, listed.store_name AS candidate, fed.text AS one, listed.text AS other,
        array_to_string(list_distinct(regexp_extract_all(fed.text || listed.text, '[^[:ascii:]]')), '') AS wide
    FROM folded AS fed
    JOIN folded AS listed USING (country, sub_chain)
    WHERE listed.is_listed AND NOT fed.is_listed
), distances AS (
    SELECT
        country, sub_chain, store_name, candidate,
        levenshtein(
            translate(one, coalesce(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(other, coalesce(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        ) AS distance
    FROM pairs
), closest AS (
    SELECT * FROM distances
    WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY country, sub_chain, store_name)
)
SELECT
    country, sub_chain, store_name,
    min(candidate) AS suggestion, CAST(min(distance) AS INTEGER) AS edits, count(candidate) AS tied
FROM folded
LEFT JOIN closest USING (country, sub_chain, store_name)
WHERE NOT is_listed
GROUP BY country, sub_chain, store_name
