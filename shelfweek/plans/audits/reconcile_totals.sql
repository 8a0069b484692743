-- uses: conform_sales, stock_asof, enrich_sellout
WITH figures AS (
    SELECT country, week_end, measure_name, source_value
    FROM (UNPIVOT conform_sales ON sold_units, sold_amount INTO NAME measure_name VALUE source_value)
    UNION ALL BY NAME
    SELECT country, week_end, measure_name, source_value
    FROM (UNPIVOT stock_asof ON COLUMNS('_units$') INTO NAME measure_name VALUE source_value)
    UNION ALL BY NAME
    SELECT country, week_end, measure_name, joined_value
    FROM (UNPIVOT enrich_sellout ON COLUMNS('_(units|amount)$') INTO NAME measure_name VALUE joined_value)
    UNION ALL BY NAME
    SELECT
        *,
        unnest(['sold_units', 'sold_amount', 'store_units', 'dc_units', 'transit_units', 'total_units']) AS measure_name
    FROM (SELECT DISTINCT country, week_end FROM conform_sales)
)
SELECT
    country, week_end, measure_name,
    coalesce(sum(source_value), 0) AS source_total,
    coalesce(sum(joined_value), 0) AS joined_total,
    joined_total - source_total AS difference,
    joined_total = source_total AS is_equal
FROM figures
GROUP BY country, week_end, measure_name
