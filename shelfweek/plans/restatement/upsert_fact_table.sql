-- uses: delivery_sums, restate_fact
WITH old AS (
    SELECT * EXCLUDE (delivery_no, currency_id) FROM delivery_sums WHERE delivery_no = 0
), outcomes AS (
    SELECT *, 'inserted' AS outcome FROM restate_fact ANTI JOIN old USING (product_id, store_id, time_id)
    UNION ALL
    SELECT *, 'updated' FROM (FROM restate_fact EXCEPT FROM old) SEMI JOIN old USING (product_id, store_id, time_id)
    UNION ALL
    SELECT *, 'unchanged' FROM (FROM restate_fact INTERSECT FROM old)
)
SELECT
    time_id,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'updated') AS updated,
    count(*) FILTER (outcome = 'unchanged') AS unchanged,
    count(*) AS fact_rows,
    sum(sold_units) AS sold_units, sum(sold_amount) AS sold_amount, sum(total_units) AS total_units
FROM outcomes
GROUP BY time_id
