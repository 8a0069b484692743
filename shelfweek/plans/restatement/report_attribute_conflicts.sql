-- uses: canonical_report
WITH cells AS (
    UNPIVOT (SELECT * REPLACE (CAST(product_id AS VARCHAR) AS product_id) FROM canonical_report)
    ON brand, product_group, product_name, product_id INTO NAME attribute_name VALUE cell
)
SELECT
    edition, report_year, report_week, channel, group_name, barcode, attribute_name,
    count(DISTINCT cell) AS distinct_values, min(cell) AS least_value, max(cell) AS greatest_value
FROM cells
WHERE COLUMNS(['report_year', 'report_week', 'channel', 'group_name', 'barcode']) IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT cell) > 1
