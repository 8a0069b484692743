-- uses: delivery_states
WITH states AS (
    SELECT *, list_value(*COLUMNS('_(units|amount)$')) AS measures FROM delivery_states
), versions AS (
    SELECT * FROM states
    QUALIFY measures IS DISTINCT FROM
        lag(measures) OVER (PARTITION BY product_id, store_id, time_id ORDER BY delivery_no)
)
SELECT
    product_id, store_id, time_id,
    delivery_no AS valid_from,
    lead(delivery_no) OVER (PARTITION BY product_id, store_id, time_id ORDER BY delivery_no) AS valid_to,
    COLUMNS('_(units|amount)$')
FROM versions
