-- uses: shelf_weeks, store_attributes
WITH stores AS (
    SELECT country, week_end, store_id, greatest(sum(sold_amount), 0) AS weight
    FROM shelf_weeks
    JOIN store_attributes USING (store_id)
    GROUP BY ALL
), countries AS (
    SELECT country, week_end, count(*) AS active_stores, sum(weight) AS active_weight FROM stores GROUP BY ALL
)
SELECT
    country, week_end, product_id, active_stores,
    count(*) FILTER (sold_units > 0 OR store_units > 0) AS carrying_stores,
    carrying_stores / active_stores AS numeric_share,
    coalesce(sum(weight) FILTER (sold_units > 0 OR store_units > 0), 0)::DOUBLE
        / nullif(active_weight, 0)::DOUBLE AS weighted_share
FROM shelf_weeks
JOIN stores USING (store_id, week_end)
JOIN countries USING (country, week_end)
GROUP BY country, week_end, product_id, active_stores, active_weight
