-- uses: canonical_products, mapped_listing
WITH entries (dimension_name, country, lookup_key, id) AS (
    SELECT 'product', country, barcode, product_id FROM canonical_products
    UNION ALL SELECT 'listing', country, store_name, store_id FROM mapped_listing
    UNION ALL SELECT 'master', country, store_code || '-' || chain_id, store_id FROM store_master
    UNION ALL SELECT 'chain', country, sub_chain, chain_id FROM chain_catalog
    UNION ALL SELECT 'calendar', 'All', strftime(cal_date, '%Y-%m-%d'), time_id FROM calendar_dim
)
SELECT
    dimension_name, country, lookup_key,
    count(*) AS source_rows,
    count(DISTINCT id) AS distinct_ids,
    CASE WHEN count(DISTINCT id) = 1 THEN min(id) END AS resolved_id,
    CASE count(DISTINCT id) WHEN 0 THEN 'unmapped' WHEN 1 THEN 'ok' ELSE 'conflict' END AS status
FROM entries
WHERE country IS NOT NULL AND lookup_key IS NOT NULL
GROUP BY ALL
