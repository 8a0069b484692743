-- uses: enrich_sellout, triage_stores, triage_outcome, reconcile_totals
WITH patches AS (
    SELECT country, store_name, min(store_id) AS patch
    FROM triage_stores
    WHERE status = 'resolved'
    GROUP BY ALL
    HAVING count(DISTINCT store_id) = 1
), repaired AS (
    SELECT *, coalesce(patch, store_id) AS final_id,
        final_id IS NOT NULL AND product_id IS NOT NULL AND time_id IS NOT NULL AS is_loaded
    FROM enrich_sellout
    LEFT JOIN patches USING (country, store_name)
    LEFT JOIN calendar_dim ON cal_date = week_end
), weeks AS (
    SELECT country, week_end, count(*) FILTER (NOT is_equal) AS unequal_measures FROM reconcile_totals GROUP BY ALL
)
SELECT
    country, week_end,
    count(found_in) AS joined_rows,
    count(found_in) FILTER (final_id IS DISTINCT FROM store_id) AS patched_rows,
    count(found_in) FILTER (final_id IS NULL) AS rows_without_store,
    count(found_in) FILTER (product_id IS NULL) AS rows_without_product,
    count(found_in) FILTER (is_loaded) AS loaded_rows,
    coalesce(sum(sold_units) FILTER (is_loaded), 0) AS sold_units,
    coalesce(sum(sold_amount) FILTER (is_loaded), 0) AS sold_amount,
    coalesce(sum(total_units) FILTER (is_loaded), 0) AS total_units,
    unequal_measures,
    outcome AS store_outcome
FROM weeks
LEFT JOIN repaired USING (country, week_end)
LEFT JOIN triage_outcome USING (country)
GROUP BY country, week_end, unequal_measures, outcome
