-- uses: warehouse
SELECT child_table, child_column, parent_table, value, count(*) AS child_rows FROM (
    SELECT 'location_info' AS child_table, 'fips_code' AS child_column, 'county_income' AS parent_table, l.fips_code AS value
    FROM location_info l WHERE l.fips_code IS NOT NULL AND l.fips_code NOT IN (SELECT fips_code FROM county_income WHERE fips_code IS NOT NULL)
    UNION ALL
    SELECT 'vehicles', 'vehicle_type_id', 'vehicle_types', v.vehicle_type_id FROM vehicles v
    WHERE v.vehicle_type_id IS NOT NULL AND v.vehicle_type_id NOT IN (SELECT vehicle_type_id FROM vehicle_types WHERE vehicle_type_id IS NOT NULL)
    UNION ALL
    SELECT 'vehicles', 'postal_code', 'location_info', v.postal_code FROM vehicles v
    WHERE v.postal_code IS NOT NULL AND v.postal_code NOT IN (SELECT postal_code FROM location_info WHERE postal_code IS NOT NULL)
    UNION ALL
    SELECT 'vehicles', 'fips_code', 'county_income', v.fips_code FROM vehicles v
    WHERE v.fips_code IS NOT NULL AND v.fips_code NOT IN (SELECT fips_code FROM county_income WHERE fips_code IS NOT NULL)
    UNION ALL
    SELECT 'vehicles', 'utility_company_id', 'utility_companies', v.utility_company_id FROM vehicles v
    WHERE v.utility_company_id IS NOT NULL AND v.utility_company_id NOT IN (SELECT utility_company_id FROM utility_companies WHERE utility_company_id IS NOT NULL)
    UNION ALL
    SELECT 'vehicles', 'cafv_id', 'cafv_eligibility', v.cafv_id FROM vehicles v
    WHERE v.cafv_id IS NOT NULL AND v.cafv_id NOT IN (SELECT cafv_id FROM cafv_eligibility WHERE cafv_id IS NOT NULL)
) GROUP BY ALL
