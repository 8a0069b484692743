-- uses: weekly_fact
SELECT
    time_id, cal_date AS week_end,
    count(*) AS fact_rows, count(DISTINCT store_id) AS stores, count(DISTINCT product_id) AS products,
    sum(sold_units) AS sold_units, sum(sold_amount) AS sold_amount, sum(store_units) AS store_units,
    sum(dc_units) AS dc_units, sum(transit_units) AS transit_units, sum(total_units) AS total_units
FROM weekly_fact
JOIN calendar_dim USING (time_id)
GROUP BY ALL
