-- One description for each product.
-- uses: canonical_products
SELECT
    product_id, min(barcode) AS barcode, min(brand) AS brand,
    min(product_group) AS product_group, min(product_name) AS product_name
FROM canonical_products
GROUP BY product_id
