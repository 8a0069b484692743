-- uses: shelf_weeks, store_attributes
WITH sums AS (
    SELECT chain_id, week_end, product_id, sum(sold_units) AS sold_units, sum(sold_amount) AS sold_amount
    FROM shelf_weeks
    JOIN store_attributes USING (store_id)
    WHERE chain_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    chain_id, week_end,
    CAST(row_number() OVER (chain_week ORDER BY sold_amount DESC, product_id) AS INTEGER) AS sales_rank,
    product_id, sold_units, sold_amount,
    sold_amount::DOUBLE / (sum(sold_amount) OVER chain_week)::DOUBLE AS amount_share
FROM sums
WHERE sold_amount > 0
WINDOW chain_week AS (PARTITION BY chain_id, week_end)
QUALIFY sales_rank <= 10
