-- Sales and chosen stock side by side with their IDs, undefined barcodes included.
-- uses: conform_sales, stock_asof, mapped_listing, canonical_products
WITH sales AS (
    SELECT
        country, week_end, chain, store_name, barcode, max(sub_chain) AS sub_chain, count(*) AS row_count,
        sum(sold_units) AS sold_units, sum(sold_amount) AS sold_amount
    FROM conform_sales
    GROUP BY ALL
), stock AS (
    SELECT
        country, week_end, chain, store_name, barcode, max(sub_chain) AS sub_chain, count(*) AS row_count,
        sum(store_units) AS store_units, sum(dc_units) AS dc_units,
        sum(transit_units) AS transit_units, sum(total_units) AS total_units
    FROM stock_asof
    GROUP BY ALL
), paired AS (
    SELECT
        country, week_end, chain, store_name, barcode,
        CASE
            WHEN stock.row_count IS NULL THEN 'sales'
            WHEN sales.row_count IS NULL THEN 'stock'
            ELSE 'both'
        END AS found_in,
        coalesce(stock.sub_chain, sales.sub_chain) AS sub_chain,
        coalesce(sold_units, 0) AS sold_units, coalesce(sold_amount, 0) AS sold_amount,
        coalesce(store_units, 0) AS store_units, coalesce(dc_units, 0) AS dc_units,
        coalesce(transit_units, 0) AS transit_units, coalesce(total_units, 0) AS total_units
    FROM sales
    FULL JOIN stock USING (country, week_end, chain, store_name, barcode)
), stores AS (
    SELECT country, store_name, min(store_id) AS store_id
    FROM mapped_listing
    GROUP BY ALL
    HAVING count(DISTINCT store_id) = 1
), products AS (
    SELECT country, barcode, min(product_id) AS product_id
    FROM canonical_products
    GROUP BY ALL
    HAVING count(DISTINCT product_id) = 1
)
SELECT
    country, week_end, chain, store_name, barcode, found_in, sub_chain, store_id, product_id,
    sold_units, sold_amount, store_units, dc_units, transit_units, total_units
FROM paired
LEFT JOIN stores USING (country, store_name)
LEFT JOIN products USING (country, barcode)
