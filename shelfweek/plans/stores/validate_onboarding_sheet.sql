SELECT row_no, 'missing_key' AS problem, country, batch_week
FROM onboarding_sheet WHERE chain_id IS NULL OR store_code IS NULL
UNION ALL
SELECT row_no, 'missing_name', country, batch_week
FROM onboarding_sheet WHERE display_name IS NULL OR street IS NULL
UNION ALL
SELECT row_no, 'unknown_chain', country, batch_week
FROM onboarding_sheet ANTI JOIN chain_catalog USING (country, chain_id) WHERE chain_id IS NOT NULL
UNION ALL
SELECT row_no, 'repeated', country, batch_week
FROM onboarding_sheet AS sheet
SEMI JOIN onboarding_sheet AS earlier
    ON earlier.chain_id = sheet.chain_id AND earlier.store_code = sheet.store_code AND earlier.row_no < sheet.row_no
UNION ALL
SELECT row_no, 'already_in_master', country, batch_week
FROM onboarding_sheet
SEMI JOIN (SELECT * FROM store_master WHERE store_id IS NOT NULL) USING (country, chain_id, store_code)
