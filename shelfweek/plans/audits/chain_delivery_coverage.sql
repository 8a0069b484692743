-- uses: conform_sales, conform_stock, stock_asof
WITH chains AS (
    SELECT country, chain FROM conform_sales UNION SELECT country, chain FROM conform_stock
), sales AS (
    SELECT country, week_end, chain, count(*) AS row_count, count(DISTINCT store_name) AS stores
    FROM conform_sales
    GROUP BY ALL
), days AS (
    SELECT DISTINCT country, chain, snapshot_date FROM conform_stock
)
SELECT
    country, week_end, chain,
    coalesce(row_count, 0) AS sales_rows,
    coalesce(stores, 0) AS sales_stores,
    (
        SELECT count(*) FROM days
        WHERE days.country = chains.country AND days.chain = chains.chain
            AND weeks.week_end - snapshot_date BETWEEN 0 AND 6
    ) AS snapshot_days,
    lag_days,
    CASE
        WHEN row_count > 0 AND lag_days IS NOT NULL THEN 'complete'
        WHEN row_count > 0 THEN 'no_stock'
        WHEN lag_days IS NOT NULL THEN 'no_sales'
        ELSE 'nothing'
    END AS status
FROM (SELECT DISTINCT country, week_end FROM conform_sales) AS weeks
JOIN chains USING (country)
LEFT JOIN sales USING (country, week_end, chain)
LEFT JOIN (SELECT DISTINCT country, week_end, chain, lag_days FROM stock_asof) USING (country, week_end, chain)
WHERE chain IS NOT NULL
