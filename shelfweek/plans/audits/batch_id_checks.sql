-- uses: enrich_sellout
SELECT
    country, week_end, time_id,
    count(*) AS total_rows,
    min(store_id) AS min_store_id, max(store_id) AS max_store_id,
    min(product_id) AS min_product_id, max(product_id) AS max_product_id,
    count(*) - count(store_id) AS rows_without_store,
    count(*) - count(product_id) AS rows_without_product,
    count(*) FILTER (store_id IS NOT NULL AND product_id IS NOT NULL AND time_id IS NOT NULL) AS loadable_rows,
    loadable_rows = total_rows AS is_complete
FROM enrich_sellout
LEFT JOIN calendar_dim ON cal_date = week_end
GROUP BY country, week_end, time_id
