-- uses: screened_sales, screened_stock
WITH delays AS (
    SELECT 'sales' AS feed, country, chain, CAST(landed_at::DATE - week_end AS INTEGER) AS delay
    FROM screened_sales WHERE bad_column IS NULL
    UNION ALL
    SELECT 'stock', country, chain, CAST(landed_at::DATE - taken_on AS INTEGER)
    FROM screened_stock WHERE bad_column IS NULL
)
SELECT
    feed, country, chain,
    count(*) AS total_rows,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_days,
    max(delay) AS max_days,
    count(*) FILTER (delay > 14) AS over_14_days,
    count(*) FILTER (delay > 21) AS over_21_days
FROM delays
GROUP BY feed, country, chain
