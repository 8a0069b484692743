-- uses: mapped_listing
WITH candidates AS (
    SELECT DISTINCT country, store_name, sub_chain, store_code
    FROM mapped_listing AS listed
    WHERE store_id IS NULL OR EXISTS (
        SELECT 1 FROM mapped_listing AS namesake
        WHERE namesake.store_id IS NULL
            AND namesake.country = listed.country AND namesake.store_name = listed.store_name
    )
), entries AS (
    SELECT DISTINCT ON (country, sub_chain) country, sub_chain, chain_id, group_name, sub_chain_name
    FROM chain_catalog
    WHERE chain_id IS NOT NULL AND group_name IS NOT NULL
    ORDER BY chain_id, group_name, sub_chain_name NULLS LAST
)
SELECT
    country, store_name, sub_chain, store_code, chain_id, group_name, sub_chain_name,
    min(store_id) AS store_id,
    CASE WHEN chain_id IS NULL THEN 'unknown_chain' WHEN min(store_id) IS NULL THEN 'new' ELSE 'resolved' END AS status
FROM candidates
LEFT JOIN entries USING (country, sub_chain)
LEFT JOIN store_master USING (country, chain_id, store_code)
GROUP BY country, store_name, sub_chain, store_code, chain_id, group_name, sub_chain_name
