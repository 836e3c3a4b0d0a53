-- uses: warehouse
SELECT table_name, key_column, key_value, occurrences FROM (
    SELECT 'cafv_eligibility' AS table_name, 'cafv_id' AS key_column, cafv_id AS key_value, count(*) AS occurrences FROM cafv_eligibility GROUP BY 3
    UNION ALL SELECT 'utility_companies', 'utility_company_id', utility_company_id, count(*) FROM utility_companies GROUP BY 3
    UNION ALL SELECT 'county_income', 'fips_code', fips_code, count(*) FROM county_income GROUP BY 3
    UNION ALL SELECT 'location_info', 'postal_code', postal_code, count(*) FROM location_info GROUP BY 3
    UNION ALL SELECT 'vehicle_types', 'vehicle_type_id', vehicle_type_id, count(*) FROM vehicle_types GROUP BY 3
    UNION ALL SELECT 'vehicles', 'dol_vehicle_id', dol_vehicle_id, count(*) FROM vehicles GROUP BY 3
) WHERE occurrences > 1 OR key_value IS NULL
