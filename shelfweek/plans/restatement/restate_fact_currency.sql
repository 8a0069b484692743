-- uses: delivery_sums
SELECT
    product_id, store_id, time_id,
    coalesce(new.currency_id, old.currency_id) AS currency_id,
    coalesce(new.sold_units, old.sold_units) AS sold_units,
    coalesce(new.sold_amount, old.sold_amount) AS sold_amount,
    coalesce(new.sold_customer_amount, old.sold_customer_amount) AS sold_customer_amount,
    coalesce(nullif(new.store_units, 0), old.store_units, 0) AS store_units,
    coalesce(nullif(new.dc_units, 0), old.dc_units, 0) AS dc_units,
    coalesce(nullif(new.transit_units, 0), old.transit_units, 0) AS transit_units,
    coalesce(nullif(new.total_units, 0), old.total_units, 0) AS total_units,
    coalesce(nullif(new.staple_units, 0), old.staple_units, 0) AS staple_units,
    coalesce(nullif(new.store_amount, 0), old.store_amount, 0) AS store_amount,
    coalesce(nullif(new.dc_amount, 0), old.dc_amount, 0) AS dc_amount,
    coalesce(nullif(new.transit_amount, 0), old.transit_amount, 0) AS transit_amount,
    coalesce(nullif(new.total_amount, 0), old.total_amount, 0) AS total_amount,
    coalesce(nullif(new.staple_amount, 0), old.staple_amount, 0) AS staple_amount
FROM (SELECT * FROM delivery_sums WHERE delivery_no = 0) AS old
FULL JOIN (SELECT * FROM delivery_sums WHERE delivery_no = 1) AS new USING (product_id, store_id, time_id)
