WITH orphans AS (
    SELECT *, 'product_id' AS id_column, product_id AS id_value
    FROM fact_versions ANTI JOIN product_dim USING (product_id)
    UNION ALL
    SELECT *, 'store_id', store_id FROM fact_versions ANTI JOIN store_master USING (store_id)
    UNION ALL
    SELECT *, 'time_id', time_id FROM fact_versions ANTI JOIN calendar_dim USING (time_id)
)
SELECT delivery_no, id_column, id_value, count(*) AS fact_rows, coalesce(sum(sold_units), 0) AS sold_units
FROM orphans
GROUP BY ALL
