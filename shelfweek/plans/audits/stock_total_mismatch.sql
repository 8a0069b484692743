-- uses: conform_stock
WITH gaps AS (
    SELECT
        *,
        coalesce(total_units, 0) - coalesce(store_units, 0) - coalesce(dc_units, 0) - coalesce(transit_units, 0) AS gap
    FROM conform_stock
)
SELECT
    country, chain, snapshot_date,
    count(*) AS stock_rows,
    count(*) FILTER (gap <> 0) AS mismatched_rows,
    count(*) FILTER (store_units < 0 OR dc_units < 0 OR transit_units < 0 OR total_units < 0) AS negative_rows,
    sum(gap) AS net_gap,
    sum(abs(gap)) AS absolute_gap
FROM gaps
GROUP BY country, chain, snapshot_date
