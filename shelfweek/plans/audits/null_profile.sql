-- uses: enrich_sellout
WITH filled AS (
    SELECT country, week_end, count(*) AS total_rows, count(COLUMNS(* EXCLUDE (country, week_end, found_in)))
    FROM enrich_sellout
    GROUP BY country, week_end
)
SELECT country, week_end, column_name, total_rows - filled_rows AS null_rows, total_rows
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (country, week_end, total_rows)) INTO NAME column_name VALUE filled_rows)
