-- uses: shelf_weeks, store_attributes
SELECT
    chain_id, week_end,
    count(*) AS shelves,
    count(*) FILTER (store_units <= 0) AS empty_shelves,
    count(*) FILTER (store_units <= 0 AND dc_units + transit_units > 0) AS empty_with_supply,
    bool_or(store_units <> 0) AS stock_reported,
    CASE WHEN stock_reported THEN empty_shelves / shelves END AS empty_rate
FROM shelf_weeks
LEFT JOIN store_attributes USING (store_id)
GROUP BY chain_id, week_end
