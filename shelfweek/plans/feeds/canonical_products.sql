-- The product dimension with canonical barcodes.
SELECT * REPLACE (regexp_replace(trim(barcode, ' '), '^0*([0-9]+)(\.0)?$', '\1') AS barcode)
FROM product_dim
