-- uses: restate_report_inventory
WITH cells AS (
    SELECT group_name, CAST(report_week AS VARCHAR) AS week_number, final_units
    FROM restate_report_inventory
    WHERE group_name IS NOT NULL AND report_week IS NOT NULL
)
SELECT 'cell' AS cell_kind, group_name AS group_label, week_number AS week_label, sum(final_units) AS final_units
FROM cells GROUP BY group_name, week_number
UNION ALL SELECT 'group_total', group_name, 'All', sum(final_units) FROM cells GROUP BY group_name
UNION ALL SELECT 'week_total', 'All', week_number, sum(final_units) FROM cells GROUP BY week_number
UNION ALL SELECT 'grand_total', 'All', 'All', sum(final_units) FROM cells HAVING count(*) > 0
