-- The measures of each key after each delivery that holds it.
-- uses: delivery_sums
SELECT
    product_id, store_id, time_id, delivery_no, sold_units, sold_amount, sold_customer_amount,
    coalesce(arg_max(store_units, delivery_no) FILTER (store_units <> 0) OVER so_far, 0) AS store_units,
    coalesce(arg_max(dc_units, delivery_no) FILTER (dc_units <> 0) OVER so_far, 0) AS dc_units,
    coalesce(arg_max(transit_units, delivery_no) FILTER (transit_units <> 0) OVER so_far, 0) AS transit_units,
    coalesce(arg_max(total_units, delivery_no) FILTER (total_units <> 0) OVER so_far, 0) AS total_units,
    coalesce(arg_max(staple_units, delivery_no) FILTER (staple_units <> 0) OVER so_far, 0) AS staple_units,
    coalesce(arg_max(store_amount, delivery_no) FILTER (store_amount <> 0) OVER so_far, 0) AS store_amount,
    coalesce(arg_max(dc_amount, delivery_no) FILTER (dc_amount <> 0) OVER so_far, 0) AS dc_amount,
    coalesce(arg_max(transit_amount, delivery_no) FILTER (transit_amount <> 0) OVER so_far, 0) AS transit_amount,
    coalesce(arg_max(total_amount, delivery_no) FILTER (total_amount <> 0) OVER so_far, 0) AS total_amount,
    coalesce(arg_max(staple_amount, delivery_no) FILTER (staple_amount <> 0) OVER so_far, 0) AS staple_amount
FROM delivery_sums
WINDOW so_far AS (PARTITION BY product_id, store_id, time_id ORDER BY delivery_no)
