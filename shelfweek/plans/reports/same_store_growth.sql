-- uses: shelf_weeks
WITH weeks AS (
    SELECT
        this.product_id, this.week_end,
        sum(this.sold_units) AS sold_units,
        count(last.store_id) AS same_stores,
        coalesce(sum(this.sold_units) FILTER (last.store_id IS NOT NULL), 0) AS same_units,
        coalesce(sum(last.sold_units), 0) AS same_previous_units
    FROM shelf_weeks AS this
    LEFT JOIN shelf_weeks AS last
        ON last.product_id = this.product_id AND last.store_id = this.store_id AND last.week_end = this.week_end - 7
    GROUP BY ALL
)
SELECT
    product_id, this.week_end, this.sold_units,
    sum(recent.sold_units) FILTER (recent.week_end = this.week_end - 7) AS previous_units,
    sum(recent.sold_units) AS trailing_units,
    this.same_stores, this.same_units, this.same_previous_units,
    CASE WHEN this.same_previous_units > 0
        THEN (this.same_units - this.same_previous_units)::DOUBLE / this.same_previous_units::DOUBLE
    END AS same_growth
FROM weeks AS this
JOIN weeks AS recent USING (product_id)
WHERE this.week_end - recent.week_end BETWEEN 0 AND 27
GROUP BY ALL
