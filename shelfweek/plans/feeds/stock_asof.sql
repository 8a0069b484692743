-- uses: conform_sales, conform_stock
WITH latest AS (
    SELECT selling.country, selling.chain, week_end, max(snapshot_date) AS snapshot_date
    FROM (SELECT DISTINCT country, chain, week_end FROM conform_sales) AS selling
    JOIN (SELECT DISTINCT country, chain, snapshot_date FROM conform_stock) AS sent
        ON sent.country = selling.country AND sent.chain = selling.chain AND week_end - snapshot_date BETWEEN 0 AND 6
    GROUP BY ALL
), chosen AS (
    SELECT weeks.week_end, stock.*
    FROM conform_stock AS stock
    JOIN (SELECT DISTINCT country, week_end FROM conform_sales) AS weeks
        ON weeks.country = stock.country AND weeks.week_end = stock.snapshot_date
    UNION ALL
    SELECT latest.week_end, stock.*
    FROM conform_stock AS stock
    JOIN latest USING (country, chain, snapshot_date)
    WHERE snapshot_date < latest.week_end
)
SELECT
    country, week_end, snapshot_date, CAST(week_end - snapshot_date AS INTEGER) AS lag_days,
    chain, sub_chain, store_name, barcode, store_units, dc_units, transit_units, total_units
FROM chosen
