-- uses: weekly_fact
SELECT
    product_id AS ProPstID,
    store_id AS SucID,
    time_id AS TmpID,
    sold_units AS SoutCantDesp,
    sold_amount AS SoutMontoDesp,
    sold_customer_amount AS SoutMontoCteDesp,
    store_units AS SoutCantExist,
    dc_units AS SoutCantCedis,
    transit_units AS SoutCantTrans,
    total_units AS SoutCantInv,
    staple_units AS SoutCantStaple,
    store_amount AS SoutMontoExist,
    dc_amount AS SoutMontoCedis,
    transit_amount AS SoutMontoTrans,
    total_amount AS SoutMontoInv,
    staple_amount AS SoutMontoStaple
FROM weekly_fact
