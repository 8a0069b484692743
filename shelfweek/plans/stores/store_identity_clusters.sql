WITH RECURSIVE links AS (
    SELECT DISTINCT one.store_id AS from_id, other.store_id AS to_id
    FROM store_master AS one
    JOIN store_master AS other USING (country, chain_id, store_code)
    WHERE one.store_id <> other.store_id
), reached (store_id, other_id) AS (
    SELECT store_id, store_id FROM store_master WHERE store_id IS NOT NULL
    UNION
    SELECT store_id, to_id FROM reached JOIN links ON from_id = other_id
)
SELECT store_id, min(other_id) AS canonical_id, count(DISTINCT other_id) AS cluster_size
FROM reached
GROUP BY store_id
