-- uses: triage_stores
SELECT
    nullif(regexp_replace(country, '[^\x00-\xFF]', '?', 'g'), '') AS country,
    nullif(regexp_replace(store_name, '[^\x00-\xFF]', '?', 'g'), '') AS store_name,
    nullif(regexp_replace(sub_chain, '[^\x00-\xFF]', '?', 'g'), '') AS sub_chain,
    nullif(regexp_replace(store_code, '[^\x00-\xFF]', '?', 'g'), '') AS store_code,
    chain_id,
    nullif(regexp_replace(group_name, '[^\x00-\xFF]', '?', 'g'), '') AS group_name,
    store_id
FROM triage_stores
WHERE status = 'resolved'
