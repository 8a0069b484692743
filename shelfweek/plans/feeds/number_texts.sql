-- Every number text of the feeds that is not missing, with its value; the value is null if it is malformed.
WITH texts AS (
    SELECT unnest([sold_units, sold_amount]) AS text FROM sellout_feed
    UNION
    SELECT unnest([store_units, dc_units, transit_units, total_units]) FROM stock_feed
), stripped AS (
    SELECT text, trim(replace(text, ',', ''), ' ') AS bare FROM texts
)
SELECT
    text,
    CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(bare AS DECIMAL(20, 4))
    END AS value
FROM stripped
WHERE lower(bare) NOT IN ('', 'nan')
