-- uses: delivery_states
WITH states AS (
    SELECT *, list_value(*COLUMNS('_(units|amount)$')) AS measures FROM delivery_states
), steps AS (
    SELECT
        delivery_no, time_id, measures,
        lag(measures) OVER in_order AS earlier,
        sold_units - lag(sold_units, 1, 0) OVER in_order AS sold_units_change,
        sold_amount - lag(sold_amount, 1, 0) OVER in_order AS sold_amount_change,
        total_units - lag(total_units, 1, 0) OVER in_order AS total_units_change
    FROM states
    WINDOW in_order AS (PARTITION BY product_id, store_id, time_id ORDER BY delivery_no)
)
SELECT
    delivery_no, time_id,
    count(*) FILTER (earlier IS NULL) AS added_keys,
    count(*) FILTER (earlier <> measures) AS changed_keys,
    count(*) FILTER (earlier = measures) AS confirmed_keys,
    sum(COLUMNS('_change$'))
FROM steps
GROUP BY delivery_no, time_id
