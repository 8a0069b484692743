-- uses: enrich_sellout, canonical_products
SELECT
    country, barcode,
    CASE WHEN ids > 1 THEN 'conflict' WHEN ids = 0 THEN 'no_id' ELSE 'unknown' END AS reason,
    min(week_end) AS first_week, max(week_end) AS last_week, count(DISTINCT store_name) AS stores,
    sum(sold_units) AS sold_units, sum(sold_amount) AS sold_amount, sum(store_units) AS store_units
FROM enrich_sellout
LEFT JOIN (SELECT country, barcode, count(DISTINCT product_id) AS ids FROM canonical_products GROUP BY ALL)
    USING (country, barcode)
WHERE product_id IS NULL AND barcode IS NOT NULL
GROUP BY ALL
