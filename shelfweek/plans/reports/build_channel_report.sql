-- uses: shelf_weeks, store_attributes, product_attributes
SELECT
    CAST(isoyear(week_end + 7) AS INTEGER) AS report_year,
    CAST(weekofyear(week_end + 7) AS INTEGER) AS report_week,
    channel, group_name, barcode, brand, product_group, product_name, product_id,
    sum(sold_units) AS sold_units, sum(sold_amount) AS sold_amount,
    sum(total_units) AS stock_units, sum(total_amount) AS stock_amount
FROM shelf_weeks
JOIN store_attributes USING (store_id)
JOIN (SELECT chain_id, min(channel) AS channel, min(group_name) AS group_name FROM chain_catalog GROUP BY chain_id)
    USING (chain_id)
JOIN product_attributes USING (product_id)
WHERE channel IS NOT NULL AND group_name IS NOT NULL AND barcode IS NOT NULL
GROUP BY ALL
