-- uses: shelf_weeks
SELECT
    product_id, store_id, this.week_end, this.store_units,
    CAST(count(*) AS INTEGER) AS weeks_seen,
    sum(recent.sold_units)::DOUBLE / count(*) AS weekly_rate,
    CASE WHEN weekly_rate > 0 THEN greatest(this.store_units, 0)::DOUBLE / weekly_rate END AS cover_weeks
FROM shelf_weeks AS this
JOIN shelf_weeks AS recent USING (product_id, store_id)
WHERE this.week_end - recent.week_end BETWEEN 0 AND 27
GROUP BY product_id, store_id, this.week_end, this.store_units
