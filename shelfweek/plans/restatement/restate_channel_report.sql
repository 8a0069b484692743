-- uses: canonical_report
WITH editions AS (
    SELECT
        edition, report_year, report_week, channel, group_name, barcode,
        max(brand) AS brand, max(product_group) AS product_group,
        max(product_name) AS product_name, max(product_id) AS product_id,
        coalesce(sum(sold_units), 0) AS sold_units, coalesce(sum(sold_amount), 0) AS sold_amount,
        coalesce(sum(stock_units), 0) AS stock_units, coalesce(sum(stock_amount), 0) AS stock_amount
    FROM canonical_report
    WHERE COLUMNS(['report_year', 'report_week', 'channel', 'group_name', 'barcode']) IS NOT NULL
    GROUP BY ALL
)
SELECT
    report_year, report_week, channel, group_name, barcode,
    coalesce(new.brand, old.brand) AS brand,
    coalesce(new.product_group, old.product_group) AS product_group,
    coalesce(new.product_name, old.product_name) AS product_name,
    coalesce(new.product_id, old.product_id) AS product_id,
    coalesce(new.sold_units, old.sold_units) AS sold_units,
    coalesce(new.sold_amount, old.sold_amount) AS sold_amount,
    coalesce(nullif(new.stock_units, 0), old.stock_units, 0) AS stock_units,
    coalesce(nullif(new.stock_amount, 0), old.stock_amount, 0) AS stock_amount
FROM (SELECT * FROM editions WHERE edition = 'old') AS old
FULL JOIN (SELECT * FROM editions WHERE edition = 'new') AS new
    USING (report_year, report_week, channel, group_name, barcode)
