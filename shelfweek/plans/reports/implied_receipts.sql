-- uses: shelf_weeks
WITH steps AS (
    SELECT product_id, store_id, this.sold_units, this.store_units - last.store_units + this.sold_units AS balance
    FROM shelf_weeks AS this
    JOIN shelf_weeks AS last USING (product_id, store_id)
    WHERE last.week_end = this.week_end - 7
)
SELECT
    product_id, store_id,
    CAST(count(*) AS INTEGER) AS step_count,
    CAST(count(*) FILTER (balance > 0) AS INTEGER) AS receipt_weeks,
    sum(greatest(balance, 0)) AS received_units,
    sum(greatest(-balance, 0)) AS vanished_units,
    sum(sold_units) AS sold_units
FROM steps
GROUP BY product_id, store_id
