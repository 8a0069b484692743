-- uses: conform_sales, conform_stock
WITH delivered (feed, country, period_date, chain, store_name, barcode, units, measures) AS (
    SELECT 'sales', country, week_end, chain, store_name, barcode, sold_units, [sold_units, sold_amount]
    FROM conform_sales
    UNION ALL
    SELECT
        'stock', country, snapshot_date, chain, store_name, barcode, store_units,
        [store_units, dc_units, transit_units, total_units]
    FROM conform_stock
)
SELECT
    feed, country, period_date, chain, store_name, barcode,
    count(*) AS copies, count(DISTINCT measures) AS variants,
    sum(coalesce(units, 0)) AS summed_units, max(coalesce(units, 0)) AS max_units
FROM delivered
WHERE chain IS NOT NULL AND store_name IS NOT NULL AND barcode <> 'No Definido'
GROUP BY ALL
HAVING count(*) > 1
