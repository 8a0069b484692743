WITH marks AS (
    SELECT
        target_no,
        count(*) FILTER (record_kind = 'store') AS store_records,
        count(*) FILTER (record_kind = 'address') AS address_records,
        coalesce(max(store_id) FILTER (record_kind = 'store'), 0) AS max_store_id,
        coalesce(max(address_id) FILTER (record_kind = 'address'), 0) AS max_address_id,
        coalesce(max(owner_id) FILTER (record_kind = 'address'), 0) AS max_owner_id
    FROM (VALUES (1), (2), (3)) AS targets (target_no)
    LEFT JOIN target_records USING (target_no)
    GROUP BY target_no
)
SELECT
    *,
    (
        SELECT max(address_id) FROM target_records AS held
        WHERE held.target_no = marks.target_no AND record_kind = 'address' AND owner_id = max_owner_id
    ) AS top_owner_address_id
FROM marks
