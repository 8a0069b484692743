-- uses: onboarding_batch, id_high_water
WITH stores AS (
    SELECT chain_id, store_code, min(display_name) AS display_name, unnest([1, 2, 3]) AS target_no
    FROM onboarding_batch
    WHERE store_code IS NOT NULL
    GROUP BY chain_id, store_code
), held AS (
    SELECT target_no, chain_id, store_code, min(store_id) AS held_id
    FROM target_records
    WHERE record_kind = 'store'
    GROUP BY ALL
), numbered AS (
    SELECT
        *,
        CASE WHEN held_id IS NULL
            THEN row_number() OVER (PARTITION BY target_no, held_id IS NULL ORDER BY chain_id, store_code)
        END AS place
    FROM stores
    LEFT JOIN held USING (target_no, chain_id, store_code)
)
SELECT
    target_no, chain_id, store_code, display_name,
    CASE WHEN held_id IS NULL THEN 'inserted' ELSE 'existing' END AS outcome,
    coalesce(held_id, max_store_id + place) AS store_id,
    max_address_id + place AS address_id,
    max_owner_id + place AS owner_id
FROM numbered
JOIN id_high_water USING (target_no)
