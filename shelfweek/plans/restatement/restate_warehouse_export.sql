-- uses: delivery_sums, export_warehouse_layout
WITH currencies AS (
    SELECT delivery_no, product_id, store_id, time_id, max(currency_id) AS MonID FROM fact_versions GROUP BY ALL
), stored AS (
    SELECT *, product_id AS ProPstID, store_id AS SucID, time_id AS TmpID
    FROM delivery_sums JOIN currencies USING (delivery_no, product_id, store_id, time_id)
    WHERE delivery_no = 0
)
SELECT
    ProPstID, SucID, TmpID, MonID,
    coalesce(SoutCantDesp, sold_units) AS SoutCantDesp,
    coalesce(SoutMontoDesp, sold_amount) AS SoutMontoDesp,
    coalesce(SoutMontoCteDesp, sold_customer_amount) AS SoutMontoCteDesp,
    coalesce(nullif(SoutCantExist, 0), store_units, 0) AS SoutCantExist,
    coalesce(nullif(SoutCantCedis, 0), dc_units, 0) AS SoutCantCedis,
    coalesce(nullif(SoutCantTrans, 0), transit_units, 0) AS SoutCantTrans,
    coalesce(nullif(SoutCantInv, 0), total_units, 0) AS SoutCantInv,
    coalesce(nullif(SoutCantStaple, 0), staple_units, 0) AS SoutCantStaple,
    coalesce(nullif(SoutMontoExist, 0), store_amount, 0) AS SoutMontoExist,
    coalesce(nullif(SoutMontoCedis, 0), dc_amount, 0) AS SoutMontoCedis,
    coalesce(nullif(SoutMontoTrans, 0), transit_amount, 0) AS SoutMontoTrans,
    coalesce(nullif(SoutMontoInv, 0), total_amount, 0) AS SoutMontoInv,
    coalesce(nullif(SoutMontoStaple, 0), staple_amount, 0) AS SoutMontoStaple
FROM stored FULL JOIN export_warehouse_layout USING (ProPstID, SucID, TmpID)
