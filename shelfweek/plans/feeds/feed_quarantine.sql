-- uses: screened_sales, screened_stock
SELECT
    'sales' AS feed, country, week_label AS period_text, chain, store_name, barcode, bad_column,
    CASE bad_column
        WHEN 'week_label' THEN week_label
        WHEN 'sold_units' THEN sold_units
        ELSE sold_amount
    END AS bad_value
FROM screened_sales
WHERE bad_column IS NOT NULL
UNION ALL
SELECT
    'stock', country, snapshot_date, chain, store_name, barcode, bad_column,
    CASE bad_column
        WHEN 'snapshot_date' THEN snapshot_date
        WHEN 'store_units' THEN store_units
        WHEN 'dc_units' THEN dc_units
        WHEN 'transit_units' THEN transit_units
        ELSE total_units
    END
FROM screened_stock
WHERE bad_column IS NOT NULL
