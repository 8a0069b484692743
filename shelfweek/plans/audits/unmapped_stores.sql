-- uses: enrich_sellout, mapped_listing
WITH suspects AS (
    SELECT country, store_name FROM mapped_listing WHERE store_id IS NULL
    UNION
    SELECT country, store_name FROM enrich_sellout WHERE store_id IS NULL
), listed AS (
    SELECT country, store_name, count(DISTINCT store_id) AS ids FROM mapped_listing GROUP BY ALL
)
SELECT
    country, store_name,
    CASE
        WHEN ids IS NULL THEN 'not_listed'
        WHEN ids = 0 THEN 'unmapped'
        WHEN ids > 1 THEN 'conflict'
        ELSE 'partly_mapped'
    END AS reason,
    count(found_in) AS joined_rows,
    coalesce(sum(sold_units), 0) AS sold_units,
    coalesce(sum(sold_amount), 0) AS sold_amount
FROM suspects
LEFT JOIN listed USING (country, store_name)
LEFT JOIN enrich_sellout USING (country, store_name)
WHERE store_name IS NOT NULL
GROUP BY ALL
