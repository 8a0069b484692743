-- The stored fact with one row per product, store and known date.
-- uses: delivery_sums
SELECT delivery_sums.*, cal_date AS week_end
FROM delivery_sums
JOIN calendar_dim USING (time_id)
WHERE delivery_no = 0
