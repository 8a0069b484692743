-- uses: conform_sales, conform_stock
WITH days AS (
    SELECT country, snapshot_date, count(*) AS stock_rows, coalesce(sum(store_units), 0) AS store_units
    FROM conform_stock
    GROUP BY ALL
)
SELECT
    days.country, snapshot_date,
    max(week_end) AS week_end, count(week_end) AS matching_weeks, stock_rows, store_units
FROM days
LEFT JOIN (SELECT DISTINCT country, week_start, week_end FROM conform_sales) AS weeks
    ON weeks.country = days.country AND snapshot_date BETWEEN week_start AND week_end
GROUP BY ALL
