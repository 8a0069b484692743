-- uses: shelf_weeks
WITH marked AS (
    SELECT
        *,
        bool_and(store_units > 0 AND sold_units <= 0)
            OVER (PARTITION BY product_id, store_id ORDER BY week_end DESC) AS is_idle_since
    FROM shelf_weeks
)
SELECT
    product_id, store_id,
    min(week_end) FILTER (is_idle_since) AS idle_since,
    max(week_end) AS last_week,
    CAST(count(*) FILTER (is_idle_since) AS INTEGER) AS idle_weeks,
    arg_max(store_units, week_end) AS store_units,
    max(week_end) FILTER (sold_units > 0) AS last_sale_week
FROM marked
GROUP BY product_id, store_id
HAVING idle_weeks >= 4
