-- uses: enrich_sellout
SELECT
    product_id, store_id, time_id,
    sum(sold_units) AS sold_units,
    sum(sold_amount) AS sold_amount,
    CAST(0 AS DECIMAL(38, 4)) AS sold_customer_amount,
    sum(store_units) AS store_units,
    sum(dc_units) AS dc_units,
    sum(transit_units) AS transit_units,
    sum(total_units) AS total_units,
    CAST(0 AS DECIMAL(38, 4)) AS staple_units,
    CAST(0 AS DECIMAL(38, 4)) AS store_amount,
    CAST(0 AS DECIMAL(38, 4)) AS dc_amount,
    CAST(0 AS DECIMAL(38, 4)) AS transit_amount,
    CAST(0 AS DECIMAL(38, 4)) AS total_amount,
    CAST(0 AS DECIMAL(38, 4)) AS staple_amount
FROM enrich_sellout
JOIN calendar_dim ON cal_date = week_end
WHERE product_id IS NOT NULL AND store_id IS NOT NULL
GROUP BY product_id, store_id, time_id
