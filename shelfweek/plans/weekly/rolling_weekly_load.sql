-- For a run on 2021-01-13.
-- uses: weekly_fact
SELECT
    product_id, store_id, time_id,
    cal_date AS week_end,
    strftime(cal_date, '%G-W%V') AS feed_week,
    strftime(cal_date + 7, '%G-W%V') AS business_week,
    COLUMNS('_(units|amount)$')
FROM weekly_fact
JOIN calendar_dim USING (time_id)
WHERE date_trunc('week', cal_date)
    IN (date_trunc('week', DATE '2021-01-13' - 21), date_trunc('week', DATE '2021-01-13' - 14))
