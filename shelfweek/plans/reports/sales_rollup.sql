-- uses: shelf_weeks, store_attributes, product_attributes
WITH described AS (
    SELECT *, CAST(date_trunc('month', week_end) AS DATE) AS month_start, unnest(['brand', 'chain', 'country']) AS grain
    FROM shelf_weeks
    JOIN store_attributes USING (store_id)
    LEFT JOIN product_attributes USING (product_id)
)
SELECT
    grain, month_start, country,
    CASE WHEN grain <> 'country' THEN chain_id END AS chain_id,
    CASE WHEN grain = 'brand' THEN brand END AS brand,
    sum(sold_units) AS sold_units, sum(sold_amount) AS sold_amount,
    count(DISTINCT store_id) FILTER (sold_units > 0) AS selling_stores
FROM described
GROUP BY ALL
