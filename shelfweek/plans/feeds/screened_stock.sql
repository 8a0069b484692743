-- Every stock row, raw and parsed, with its first malformed column if it has one.
-- uses: number_texts, date_texts
SELECT
    feed.*,
    taken.value AS taken_on,
    store.value AS in_store,
    dc.value AS in_dc,
    transit.value AS in_transit,
    total.value AS in_total,
    CASE
        WHEN taken.value IS NULL THEN 'snapshot_date'
        WHEN store.text IS NOT NULL AND store.value IS NULL THEN 'store_units'
        WHEN dc.text IS NOT NULL AND dc.value IS NULL THEN 'dc_units'
        WHEN transit.text IS NOT NULL AND transit.value IS NULL THEN 'transit_units'
        WHEN total.text IS NOT NULL AND total.value IS NULL THEN 'total_units'
    END AS bad_column
FROM stock_feed AS feed
LEFT JOIN date_texts AS taken ON taken.text = snapshot_date
LEFT JOIN number_texts AS store ON store.text = store_units
LEFT JOIN number_texts AS dc ON dc.text = dc_units
LEFT JOIN number_texts AS transit ON transit.text = transit_units
LEFT JOIN number_texts AS total ON total.text = total_units
