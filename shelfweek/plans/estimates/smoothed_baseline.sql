-- uses: shelf_weeks
SELECT
    product_id, store_id,
    CAST(count(*) AS INTEGER) AS weeks_used,
    max(week_end) AS last_week,
    list_reduce(
        list(greatest(sold_units, 0)::DOUBLE ORDER BY week_end),
        lambda smoothed, demand: 0.7 * smoothed + 0.3 * least(demand, 3 * smoothed + 1)
    ) AS baseline_units
FROM shelf_weeks
WHERE store_units > 0
GROUP BY product_id, store_id
