-- uses: weekly_fact
SELECT
    product_id, store_id, time_id,
    CAST(row_number() OVER (PARTITION BY time_id ORDER BY product_id, store_id) AS INTEGER) AS row_rank,
    COLUMNS('_(units|amount)$')
FROM weekly_fact
QUALIFY row_rank <= 3
