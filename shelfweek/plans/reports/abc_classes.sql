-- uses: shelf_weeks, store_attributes
WITH shelves AS (
    SELECT store_id, product_id, country, sum(sold_amount) AS sold_amount
    FROM shelf_weeks
    JOIN store_attributes USING (store_id)
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS sales_rank,
        sum(sold_amount) OVER best_first AS running_amount,
        sum(sold_amount) OVER (PARTITION BY country) AS overall
    FROM shelves
    WHERE sold_amount > 0
    WINDOW best_first AS (PARTITION BY country ORDER BY sold_amount DESC, store_id, product_id)
)
SELECT
    * EXCLUDE (overall),
    CASE
        WHEN (running_amount - sold_amount) * 100 < overall * 80 THEN 'A'
        WHEN (running_amount - sold_amount) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
