-- uses: screened_stock
SELECT
    country, taken_on AS snapshot_date, chain, sub_chain, store_name,
    regexp_replace(trim(barcode, ' '), '^0*([0-9]+)(\.0)?$', '\1') AS barcode,
    in_store AS store_units, in_dc AS dc_units, in_transit AS transit_units, in_total AS total_units
FROM screened_stock
WHERE bad_column IS NULL
