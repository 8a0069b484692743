-- uses: canonical_report
SELECT
    report_year, report_week, channel, group_name, barcode,
    old.stock_units AS old_units,
    new.stock_units AS new_units,
    CAST(old.stock_units AS DECIMAL(38, 4)) - new.stock_units AS difference,
    coalesce(nullif(new.stock_units, 0), old.stock_units, 0) AS final_units
FROM (SELECT * FROM canonical_report WHERE edition = 'new') AS new
LEFT JOIN (SELECT * FROM canonical_report WHERE edition = 'old') AS old
    USING (report_year, report_week, channel, group_name, barcode)
