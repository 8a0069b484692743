-- For batch week 2021-W06.
-- uses: triage_stores
SELECT
    country, '2021-W06' AS batch_week, NULL::VARCHAR AS business_unit,
    sub_chain_name || ' (' || store_code || ')' AS display_name,
    NULL::VARCHAR AS description, NULL::DATE AS opened_on, NULL::DECIMAL(20, 4) AS floor_area,
    NULL::VARCHAR AS phone, NULL::VARCHAR AS phone_alt, NULL::VARCHAR AS fax, NULL::VARCHAR AS email,
    NULL::VARCHAR AS tax_code, NULL::VARCHAR AS url, NULL::DATE AS joined_on,
    store_code, 3 AS store_class, chain_id, NULL::INTEGER AS status_code, NULL::INTEGER AS city_code,
    store_name AS street, NULL::VARCHAR AS exterior_no, NULL::VARCHAR AS interior_no,
    'X' AS district, 'X' AS cross_streets, '00000' AS postal_code
FROM triage_stores
WHERE status = 'new'
