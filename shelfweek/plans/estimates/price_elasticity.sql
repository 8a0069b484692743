-- uses: shelf_weeks
WITH logs AS (
    SELECT product_id, store_id, ln(sold_amount::DOUBLE / sold_units::DOUBLE) AS price, ln(sold_units::DOUBLE) AS units
    FROM shelf_weeks
    WHERE sold_units > 0 AND sold_amount > 0
), centred AS (
    SELECT product_id, store_id, price - avg(price) OVER shelf AS x, units - avg(units) OVER shelf AS y
    FROM logs
    WINDOW shelf AS (PARTITION BY product_id, store_id)
)
SELECT
    product_id, count(*) AS observations, count(DISTINCT store_id) AS stores,
    CASE WHEN count(*) >= 10 AND sum(x * x) >= 0.0001 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY product_id
