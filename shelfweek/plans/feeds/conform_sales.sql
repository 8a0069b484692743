-- uses: screened_sales
SELECT
    country, week_start, week_end, chain, sub_chain, store_name,
    regexp_replace(trim(barcode, ' '), '^0*([0-9]+)(\.0)?$', '\1') AS barcode,
    units AS sold_units, amount AS sold_amount
FROM screened_sales
WHERE bad_column IS NULL
