-- Each delivery of the fact, summed per key.
SELECT
    product_id, store_id, time_id, delivery_no,
    max(currency_id) AS currency_id,
    coalesce(sum(sold_units), 0) AS sold_units,
    coalesce(sum(sold_amount), 0) AS sold_amount,
    coalesce(sum(sold_customer_amount), 0) AS sold_customer_amount,
    coalesce(sum(store_units), 0) AS store_units,
    coalesce(sum(dc_units), 0) AS dc_units,
    coalesce(sum(transit_units), 0) AS transit_units,
    coalesce(sum(total_units), 0) AS total_units,
    coalesce(sum(staple_units), 0) AS staple_units,
    coalesce(sum(store_amount), 0) AS store_amount,
    coalesce(sum(dc_amount), 0) AS dc_amount,
    coalesce(sum(transit_amount), 0) AS transit_amount,
    coalesce(sum(total_amount), 0) AS total_amount,
    coalesce(sum(staple_amount), 0) AS staple_amount
FROM fact_versions
WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND time_id IS NOT NULL
GROUP BY product_id, store_id, time_id, delivery_no
