-- uses: raw_zone_profile, star_control_totals
SELECT 'warehouse' AS "zone", table_name, row_count, sales_amount FROM star_control_totals
UNION ALL
SELECT 'clean', table_name, row_count, sales_amount FROM star_control_totals WHERE table_name != 'DimSuppliers'
UNION ALL
SELECT DISTINCT 'raw', table_name, row_count, NULL::DECIMAL(38, 8) FROM raw_zone_profile
