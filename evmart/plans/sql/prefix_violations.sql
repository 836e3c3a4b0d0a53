-- uses: warehouse
SELECT table_name, column_name, prefix, value, count(*) AS occurrences FROM (
    SELECT 'cafv_eligibility' AS table_name, 'cafv_id' AS column_name, 'cafv' AS prefix, cafv_id AS value FROM cafv_eligibility
    UNION ALL SELECT 'utility_companies', 'utility_company_id', 'uc', utility_company_id FROM utility_companies
    UNION ALL SELECT 'vehicle_types', 'vehicle_type_id', 'vm', vehicle_type_id FROM vehicle_types
    UNION ALL SELECT 'vehicles', 'vehicle_type_id', 'vm', vehicle_type_id FROM vehicles
    UNION ALL SELECT 'vehicles', 'utility_company_id', 'uc', utility_company_id FROM vehicles
    UNION ALL SELECT 'vehicles', 'cafv_id', 'cafv', cafv_id FROM vehicles
    UNION ALL SELECT 'vehicles', 'vin', 'xxxxxx', vin FROM vehicles
) WHERE value IS NOT NULL AND NOT starts_with(value, prefix)
GROUP BY ALL
