-- Every sales row, raw and parsed, with its first malformed column if it has one.
-- uses: number_texts, date_texts
SELECT
    feed.*,
    first_day.value AS week_start,
    last_day.value AS week_end,
    units.value AS units,
    amount.value AS amount,
    CASE
        WHEN first_day.value IS NULL OR last_day.value IS NULL THEN 'week_label'
        WHEN units.text IS NOT NULL AND units.value IS NULL THEN 'sold_units'
        WHEN amount.text IS NOT NULL AND amount.value IS NULL THEN 'sold_amount'
    END AS bad_column
FROM sellout_feed AS feed
LEFT JOIN date_texts AS first_day ON first_day.text = string_split(week_label, ' ')[3]
LEFT JOIN date_texts AS last_day ON last_day.text = string_split(week_label, ' ')[-1]
LEFT JOIN number_texts AS units ON units.text = sold_units
LEFT JOIN number_texts AS amount ON amount.text = sold_amount
