-- The store listing with its IDs as numbers, null where they are not mapped.
SELECT
    country, store_name, sub_chain, store_code,
    TRY_CAST(regexp_extract(trim(store_id, ' '), '^0*([1-9][0-9]{0,17})(\.0)?$', 1) AS BIGINT) AS store_id
FROM store_listing
