-- uses: stock_asof
SELECT
    country, week_end, chain,
    sum(coalesce(store_units, 0)) FILTER (lag_days = 0) AS lag_0,
    sum(coalesce(store_units, 0)) FILTER (lag_days = 1) AS lag_1,
    sum(coalesce(store_units, 0)) FILTER (lag_days = 2) AS lag_2,
    sum(coalesce(store_units, 0)) FILTER (lag_days = 3) AS lag_3,
    sum(coalesce(store_units, 0)) FILTER (lag_days = 4) AS lag_4,
    sum(coalesce(store_units, 0)) FILTER (lag_days = 5) AS lag_5,
    sum(coalesce(store_units, 0)) FILTER (lag_days = 6) AS lag_6
FROM stock_asof
WHERE chain IS NOT NULL
GROUP BY country, week_end, chain
