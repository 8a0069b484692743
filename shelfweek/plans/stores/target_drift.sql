WITH held AS (
    SELECT target_no, chain_id, store_code, min(store_id) AS least_id, count(DISTINCT store_id) AS ids
    FROM target_records
    WHERE record_kind = 'store' AND target_no BETWEEN 1 AND 3
        AND store_id IS NOT NULL AND chain_id IS NOT NULL AND store_code IS NOT NULL
    GROUP BY ALL
), stores AS (
    SELECT
        chain_id, store_code,
        min(least_id) FILTER (held.target_no = 1) AS store_id_1,
        min(least_id) FILTER (held.target_no = 2) AS store_id_2,
        min(least_id) FILTER (held.target_no = 3) AS store_id_3,
        count(*) < 3 AS is_missing,
        count(DISTINCT least_id) > 1 AS ids_differ,
        max(ids) > 1 AS is_doubled,
        bool_or(owner_id IS NULL) AS lacks_address
    FROM held
    LEFT JOIN (SELECT DISTINCT target_no, owner_id FROM target_records WHERE record_kind = 'address') AS owners
        ON owners.target_no = held.target_no AND owner_id = least_id
    GROUP BY chain_id, store_code
)
SELECT * FROM stores WHERE is_missing OR ids_differ OR is_doubled OR lacks_address
