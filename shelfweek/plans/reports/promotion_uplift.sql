-- For cuts of 10 percent or more. Prices are in whole ten-thousandths.
-- uses: replay_fact_deliveries
WITH priced AS (
    SELECT
        product_id, store_id, sold_units,
        (CAST(sold_amount * 10000 AS HUGEINT) * 20000 + CAST(sold_units * 10000 AS HUGEINT))
            // (CAST(sold_units * 10000 AS HUGEINT) * 2) AS price
    FROM replay_fact_deliveries JOIN calendar_dim USING (time_id)
    WHERE sold_units > 0 AND sold_amount > 0
), judged AS (
    SELECT
        *,
        quantile_disc(price, 0.5) OVER (PARTITION BY product_id, store_id) AS regular_price,
        price * 100 <= regular_price * 90 AND price < regular_price AS is_promoted
    FROM priced
), compared AS (
    SELECT *, avg(sold_units::DOUBLE) FILTER (NOT is_promoted) OVER (PARTITION BY product_id, store_id) AS regular_rate
    FROM judged
)
SELECT
    product_id,
    count(DISTINCT store_id) AS stores,
    count(*) AS promoted_weeks,
    avg(1 - price / regular_price) AS mean_discount,
    sum(sold_units) AS promoted_units,
    sum(regular_rate) AS regular_units,
    promoted_units::DOUBLE / regular_units - 1 AS uplift
FROM compared
WHERE is_promoted
GROUP BY product_id
