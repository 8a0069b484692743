-- uses: numbered_requests
SELECT
    target_no, row_no, max_address_id + place AS address_id, street,
    coalesce(exterior_no, '') AS exterior_no, coalesce(interior_no, '') AS interior_no,
    CASE WHEN target_no > 1 THEN district END AS district,
    CASE WHEN target_no > 1 THEN cross_streets END AS cross_streets,
    CASE WHEN regexp_full_match(postal_code, ' *0+(\.0)? *') THEN '00000' ELSE postal_code END AS postal_code,
    NULL::INTEGER AS settlement_code, 216 AS city_code, 3 AS owner_type, 1 AS address_type,
    max_owner_id + place AS owner_id, 1 AS status_code
FROM numbered_requests
