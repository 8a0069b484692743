-- uses: weekly_fact, weekly_fact_rejects, canonical_products, triage_stores, onboard_stores_end_to_end
WITH offers AS (
    SELECT country, store_name, store_id FROM triage_stores WHERE status = 'resolved'
    UNION ALL
    SELECT country, store_name, onboarded.store_id
    FROM triage_stores JOIN onboard_stores_end_to_end AS onboarded USING (chain_id, store_code)
    WHERE status = 'new' AND target_no = 2
), offered AS (
    SELECT country, store_name, min(store_id) AS store_id FROM offers GROUP BY ALL HAVING count(DISTINCT store_id) = 1
), products AS (
    SELECT country, barcode, min(product_id) AS product_id FROM canonical_products GROUP BY ALL
)
SELECT
    product_id, store_id, time_id,
    count(*) AS recovered_rows,
    if(count(fact.sold_units) > 0, 'added', 'inserted') AS outcome,
    sum(rejects.sold_units) + coalesce(min(fact.sold_units), 0) AS sold_units,
    sum(rejects.sold_amount) + coalesce(min(fact.sold_amount), 0) AS sold_amount,
    sum(rejects.store_units) + coalesce(min(fact.store_units), 0) AS store_units,
    sum(rejects.dc_units) + coalesce(min(fact.dc_units), 0) AS dc_units,
    sum(rejects.transit_units) + coalesce(min(fact.transit_units), 0) AS transit_units,
    sum(rejects.total_units) + coalesce(min(fact.total_units), 0) AS total_units
FROM weekly_fact_rejects AS rejects
JOIN offered USING (country, store_name)
JOIN products USING (country, barcode)
JOIN calendar_dim ON cal_date = week_end
LEFT JOIN weekly_fact AS fact USING (product_id, store_id, time_id)
WHERE reason = 'no_store'
GROUP BY product_id, store_id, time_id
