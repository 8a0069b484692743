-- uses: paired_sellout
SELECT
    country, week_end, chain, store_name, barcode, found_in,
    CASE
        WHEN barcode = 'No Definido' THEN 'undefined_barcode'
        WHEN product_id IS NULL THEN 'no_product'
        WHEN store_id IS NULL THEN 'no_store'
        WHEN time_id IS NULL THEN 'no_time'
    END AS reason,
    sold_units, sold_amount, store_units, dc_units, transit_units, total_units
FROM paired_sellout
LEFT JOIN calendar_dim ON cal_date = week_end
WHERE reason IS NOT NULL
