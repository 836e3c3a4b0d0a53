-- uses: warehouse
SELECT table_name, column_name, declared_type, value, count(*) AS occurrences FROM (
    SELECT 'cafv_eligibility' AS table_name, 'cafv_id' AS column_name, 'varchar(5)' AS declared_type, CAST(cafv_id AS VARCHAR) AS value FROM cafv_eligibility WHERE cafv_id IS NOT NULL AND length(cafv_id) > 5
    UNION ALL SELECT 'utility_companies' AS table_name, 'utility_company_id' AS column_name, 'varchar(5)' AS declared_type, CAST(utility_company_id AS VARCHAR) AS value FROM utility_companies WHERE utility_company_id IS NOT NULL AND length(utility_company_id) > 5
    UNION ALL SELECT 'county_income' AS table_name, 'fips_code' AS column_name, 'varchar(5)' AS declared_type, CAST(fips_code AS VARCHAR) AS value FROM county_income WHERE fips_code IS NOT NULL AND length(fips_code) > 5
    UNION ALL SELECT 'county_income' AS table_name, 'income_year' AS column_name, 'varchar(4)' AS declared_type, CAST(income_year AS VARCHAR) AS value FROM county_income WHERE income_year IS NOT NULL AND length(income_year) > 4
    UNION ALL SELECT 'county_income', 'percapita_income', 'decimal(10,2)', CAST(percapita_income AS VARCHAR) FROM county_income WHERE percapita_income IS NOT NULL AND abs(percapita_income) >= 100000000
    UNION ALL SELECT 'location_info' AS table_name, 'postal_code' AS column_name, 'varchar(5)' AS declared_type, CAST(postal_code AS VARCHAR) AS value FROM location_info WHERE postal_code IS NOT NULL AND length(postal_code) > 5
    UNION ALL SELECT 'location_info' AS table_name, 'fips_code' AS column_name, 'varchar(5)' AS declared_type, CAST(fips_code AS VARCHAR) AS value FROM location_info WHERE fips_code IS NOT NULL AND length(fips_code) > 5
    UNION ALL SELECT 'location_info' AS table_name, 'state' AS column_name, 'varchar(2)' AS declared_type, CAST(state AS VARCHAR) AS value FROM location_info WHERE state IS NOT NULL AND length(state) > 2
    UNION ALL SELECT 'location_info', 'latitude', 'decimal(10,6)', CAST(latitude AS VARCHAR) FROM location_info WHERE latitude IS NOT NULL AND abs(latitude) >= 10000
    UNION ALL SELECT 'location_info', 'longitude', 'decimal(10,6)', CAST(longitude AS VARCHAR) FROM location_info WHERE longitude IS NOT NULL AND abs(longitude) >= 10000
    UNION ALL SELECT 'vehicle_types' AS table_name, 'vehicle_type_id' AS column_name, 'varchar(6)' AS declared_type, CAST(vehicle_type_id AS VARCHAR) AS value FROM vehicle_types WHERE vehicle_type_id IS NOT NULL AND length(vehicle_type_id) > 6
    UNION ALL SELECT 'vehicle_types' AS table_name, 'model_year' AS column_name, 'varchar(4)' AS declared_type, CAST(model_year AS VARCHAR) AS value FROM vehicle_types WHERE model_year IS NOT NULL AND length(model_year) > 4
    UNION ALL SELECT 'vehicles' AS table_name, 'dol_vehicle_id' AS column_name, 'varchar(9)' AS declared_type, CAST(dol_vehicle_id AS VARCHAR) AS value FROM vehicles WHERE dol_vehicle_id IS NOT NULL AND length(dol_vehicle_id) > 9
    UNION ALL SELECT 'vehicles' AS table_name, 'vehicle_type_id' AS column_name, 'varchar(6)' AS declared_type, CAST(vehicle_type_id AS VARCHAR) AS value FROM vehicles WHERE vehicle_type_id IS NOT NULL AND length(vehicle_type_id) > 6
    UNION ALL SELECT 'vehicles' AS table_name, 'postal_code' AS column_name, 'varchar(5)' AS declared_type, CAST(postal_code AS VARCHAR) AS value FROM vehicles WHERE postal_code IS NOT NULL AND length(postal_code) > 5
    UNION ALL SELECT 'vehicles' AS table_name, 'fips_code' AS column_name, 'varchar(5)' AS declared_type, CAST(fips_code AS VARCHAR) AS value FROM vehicles WHERE fips_code IS NOT NULL AND length(fips_code) > 5
    UNION ALL SELECT 'vehicles' AS table_name, 'utility_company_id' AS column_name, 'varchar(5)' AS declared_type, CAST(utility_company_id AS VARCHAR) AS value FROM vehicles WHERE utility_company_id IS NOT NULL AND length(utility_company_id) > 5
    UNION ALL SELECT 'vehicles' AS table_name, 'cafv_id' AS column_name, 'varchar(5)' AS declared_type, CAST(cafv_id AS VARCHAR) AS value FROM vehicles WHERE cafv_id IS NOT NULL AND length(cafv_id) > 5
    UNION ALL SELECT 'vehicles' AS table_name, 'vin' AS column_name, 'varchar(10)' AS declared_type, CAST(vin AS VARCHAR) AS value FROM vehicles WHERE vin IS NOT NULL AND length(vin) > 10
    UNION ALL SELECT 'vehicles', 'electric_range', 'decimal(10,1)', CAST(electric_range AS VARCHAR) FROM vehicles WHERE electric_range IS NOT NULL AND abs(electric_range) >= 1000000000
    UNION ALL SELECT 'vehicles', 'base_msrp', 'decimal(10,2)', CAST(base_msrp AS VARCHAR) FROM vehicles WHERE base_msrp IS NOT NULL AND abs(base_msrp) >= 100000000
) GROUP BY ALL
