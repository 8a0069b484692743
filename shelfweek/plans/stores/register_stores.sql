-- uses: numbered_requests
SELECT
    target_no, row_no, max_store_id + place AS store_id,
    coalesce(business_unit, '') AS business_unit, display_name, coalesce(description, '') AS description,
    opened_on, floor_area,
    coalesce(phone, '') AS phone, coalesce(phone_alt, '') AS phone_alt, coalesce(fax, '') AS fax,
    CASE WHEN target_no = 1 THEN coalesce(email, '') END AS email,
    coalesce(tax_code, '') AS tax_code,
    CASE WHEN target_no = 1 THEN coalesce(url, '') END AS url,
    joined_on, store_code,
    CASE WHEN target_no > 1 THEN '' END AS alt_tax_code,
    CASE WHEN target_no > 1 THEN 0 END AS is_dc,
    store_class, chain_id, NULL::INTEGER AS dock_type, 1 AS status_code,
    CASE WHEN target_no = 3 THEN 1 END AS promoter
FROM numbered_requests
