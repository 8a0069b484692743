-- uses: shelf_weeks
WITH marked AS (
    SELECT
        product_id, store_id, week_end, sold_units, store_units,
        coalesce(lag(store_units) OVER in_order <= 0 AND lag(week_end) OVER in_order = week_end - 7, false) AS goes_on,
        (avg(sold_units) FILTER (store_units > 0) OVER (PARTITION BY product_id, store_id))::DOUBLE AS normal_rate
    FROM shelf_weeks
    WINDOW in_order AS (PARTITION BY product_id, store_id ORDER BY week_end)
), numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY product_id, store_id ORDER BY week_end) AS spell
    FROM marked
    WHERE store_units <= 0
)
SELECT
    product_id, store_id, min(week_end) AS first_week, max(week_end) AS last_week,
    CAST(count(*) AS INTEGER) AS spell_weeks, sum(sold_units) AS sold_units, normal_rate,
    CASE WHEN normal_rate IS NOT NULL
        THEN greatest(normal_rate * count(*) - sum(sold_units)::DOUBLE, 0)
    END AS lost_units
FROM numbered
GROUP BY product_id, store_id, spell, normal_rate
