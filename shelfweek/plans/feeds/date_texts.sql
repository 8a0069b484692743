-- Every date text of the feeds that is a real date, with that date.
WITH texts AS (
    SELECT unnest(string_split(week_label, ' ')) AS text FROM sellout_feed
    UNION
    SELECT snapshot_date FROM stock_feed
)
SELECT text, CAST(try_strptime(text, '%d-%m-%Y') AS DATE) AS value
FROM texts
WHERE regexp_full_match(text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND year(value) >= 1
