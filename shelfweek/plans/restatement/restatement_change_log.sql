-- uses: delivery_sums
WITH cells AS (
    UNPIVOT delivery_sums ON COLUMNS('_(units|amount)$') INTO NAME measure_name VALUE cell
), changes AS (
    SELECT
        product_id, store_id, time_id, measure_name, old.cell AS old_value, new.cell AS new_value,
        new.cell = 0 AND NOT starts_with(measure_name, 'sold_') AS is_kept
    FROM cells AS old
    JOIN cells AS new USING (product_id, store_id, time_id, measure_name)
    WHERE old.delivery_no = 0 AND new.delivery_no = 1 AND old.cell <> new.cell
)
SELECT
    * EXCLUDE (is_kept),
    old_value - new_value AS difference,
    CASE WHEN is_kept THEN old_value ELSE new_value END AS final_value,
    CASE WHEN is_kept THEN 'kept_old' ELSE 'replaced' END AS outcome
FROM changes
