-- uses: warehouse
SELECT r.table_name, r.rule, r.column_name, CAST(coalesce(c.violations, 0) AS BIGINT) AS violations, r.blocking
FROM (VALUES
    ('cafv_eligibility', 'primary_key', 'cafv_id', true),
    ('utility_companies', 'primary_key', 'utility_company_id', true),
    ('county_income', 'primary_key', 'fips_code', true),
    ('location_info', 'primary_key', 'postal_code', true),
    ('vehicle_types', 'primary_key', 'vehicle_type_id', true),
    ('vehicles', 'primary_key', 'dol_vehicle_id', true),
    ('location_info', 'foreign_key', 'fips_code', true),
    ('vehicles', 'foreign_key', 'vehicle_type_id', true),
    ('vehicles', 'foreign_key', 'postal_code', true),
    ('vehicles', 'foreign_key', 'fips_code', true),
    ('vehicles', 'foreign_key', 'utility_company_id', true),
    ('vehicles', 'foreign_key', 'cafv_id', true),
    ('county_income', 'not_null', 'income_year', true),
    ('location_info', 'not_null', 'county', true),
    ('location_info', 'not_null', 'city', false),
    ('location_info', 'not_null', 'state', true),
    ('location_info', 'not_null', 'latitude', false),
    ('location_info', 'not_null', 'longitude', false),
    ('vehicle_types', 'not_null', 'model_year', true),
    ('vehicle_types', 'not_null', 'make', false),
    ('vehicle_types', 'not_null', 'model', false),
    ('vehicles', 'not_null', 'vehicle_type_id', true),
    ('vehicles', 'not_null', 'postal_code', true),
    ('vehicles', 'not_null', 'vin', true),
    ('cafv_eligibility', 'prefix', 'cafv_id', true),
    ('utility_companies', 'prefix', 'utility_company_id', true),
    ('vehicle_types', 'prefix', 'vehicle_type_id', true),
    ('vehicles', 'prefix', 'vehicle_type_id', true),
    ('vehicles', 'prefix', 'utility_company_id', true),
    ('vehicles', 'prefix', 'cafv_id', true),
    ('vehicles', 'prefix', 'vin', true),
    ('cafv_eligibility', 'width', 'cafv_id', true),
    ('utility_companies', 'width', 'utility_company_id', true),
    ('county_income', 'width', 'fips_code', true),
    ('county_income', 'width', 'income_year', true),
    ('county_income', 'width', 'percapita_income', true),
    ('location_info', 'width', 'postal_code', true),
    ('location_info', 'width', 'fips_code', true),
    ('location_info', 'width', 'state', true),
    ('location_info', 'width', 'latitude', true),
    ('location_info', 'width', 'longitude', true),
    ('vehicle_types', 'width', 'vehicle_type_id', true),
    ('vehicle_types', 'width', 'model_year', true),
    ('vehicles', 'width', 'dol_vehicle_id', true),
    ('vehicles', 'width', 'vehicle_type_id', true),
    ('vehicles', 'width', 'postal_code', true),
    ('vehicles', 'width', 'fips_code', true),
    ('vehicles', 'width', 'utility_company_id', true),
    ('vehicles', 'width', 'cafv_id', true),
    ('vehicles', 'width', 'vin', true),
    ('vehicles', 'width', 'electric_range', true),
    ('vehicles', 'width', 'base_msrp', true)
) AS r(table_name, rule, column_name, blocking)
LEFT JOIN (
    SELECT 'cafv_eligibility', 'primary_key', 'cafv_id', coalesce(sum(n), 0) FROM (SELECT cafv_id, count(*) AS n FROM cafv_eligibility GROUP BY cafv_id HAVING count(*) > 1 OR cafv_id IS NULL)
    UNION ALL SELECT 'utility_companies', 'primary_key', 'utility_company_id', coalesce(sum(n), 0) FROM (SELECT utility_company_id, count(*) AS n FROM utility_companies GROUP BY utility_company_id HAVING count(*) > 1 OR utility_company_id IS NULL)
    UNION ALL SELECT 'county_income', 'primary_key', 'fips_code', coalesce(sum(n), 0) FROM (SELECT fips_code, count(*) AS n FROM county_income GROUP BY fips_code HAVING count(*) > 1 OR fips_code IS NULL)
    UNION ALL SELECT 'location_info', 'primary_key', 'postal_code', coalesce(sum(n), 0) FROM (SELECT postal_code, count(*) AS n FROM location_info GROUP BY postal_code HAVING count(*) > 1 OR postal_code IS NULL)
    UNION ALL SELECT 'vehicle_types', 'primary_key', 'vehicle_type_id', coalesce(sum(n), 0) FROM (SELECT vehicle_type_id, count(*) AS n FROM vehicle_types GROUP BY vehicle_type_id HAVING count(*) > 1 OR vehicle_type_id IS NULL)
    UNION ALL SELECT 'vehicles', 'primary_key', 'dol_vehicle_id', coalesce(sum(n), 0) FROM (SELECT dol_vehicle_id, count(*) AS n FROM vehicles GROUP BY dol_vehicle_id HAVING count(*) > 1 OR dol_vehicle_id IS NULL)
    UNION ALL SELECT 'location_info', 'foreign_key', 'fips_code', count(*) FROM location_info WHERE fips_code IS NOT NULL AND fips_code NOT IN (SELECT fips_code FROM county_income WHERE fips_code IS NOT NULL)
    UNION ALL SELECT 'vehicles', 'foreign_key', 'vehicle_type_id', count(*) FROM vehicles WHERE vehicle_type_id IS NOT NULL AND vehicle_type_id NOT IN (SELECT vehicle_type_id FROM vehicle_types WHERE vehicle_type_id IS NOT NULL)
    UNION ALL SELECT 'vehicles', 'foreign_key', 'postal_code', count(*) FROM vehicles WHERE postal_code IS NOT NULL AND postal_code NOT IN (SELECT postal_code FROM location_info WHERE postal_code IS NOT NULL)
    UNION ALL SELECT 'vehicles', 'foreign_key', 'fips_code', count(*) FROM vehicles WHERE fips_code IS NOT NULL AND fips_code NOT IN (SELECT fips_code FROM county_income WHERE fips_code IS NOT NULL)
    UNION ALL SELECT 'vehicles', 'foreign_key', 'utility_company_id', count(*) FROM vehicles WHERE utility_company_id IS NOT NULL AND utility_company_id NOT IN (SELECT utility_company_id FROM utility_companies WHERE utility_company_id IS NOT NULL)
    UNION ALL SELECT 'vehicles', 'foreign_key', 'cafv_id', count(*) FROM vehicles WHERE cafv_id IS NOT NULL AND cafv_id NOT IN (SELECT cafv_id FROM cafv_eligibility WHERE cafv_id IS NOT NULL)
    UNION ALL SELECT 'county_income', 'not_null', 'income_year', count(*) FROM county_income WHERE income_year IS NULL
    UNION ALL SELECT 'location_info', 'not_null', 'county', count(*) FROM location_info WHERE county IS NULL
    UNION ALL SELECT 'location_info', 'not_null', 'city', count(*) FROM location_info WHERE city IS NULL
    UNION ALL SELECT 'location_info', 'not_null', 'state', count(*) FROM location_info WHERE state IS NULL
    UNION ALL SELECT 'location_info', 'not_null', 'latitude', count(*) FROM location_info WHERE latitude IS NULL
    UNION ALL SELECT 'location_info', 'not_null', 'longitude', count(*) FROM location_info WHERE longitude IS NULL
    UNION ALL SELECT 'vehicle_types', 'not_null', 'model_year', count(*) FROM vehicle_types WHERE model_year IS NULL
    UNION ALL SELECT 'vehicle_types', 'not_null', 'make', count(*) FROM vehicle_types WHERE make IS NULL
    UNION ALL SELECT 'vehicle_types', 'not_null', 'model', count(*) FROM vehicle_types WHERE model IS NULL
    UNION ALL SELECT 'vehicles', 'not_null', 'vehicle_type_id', count(*) FROM vehicles WHERE vehicle_type_id IS NULL
    UNION ALL SELECT 'vehicles', 'not_null', 'postal_code', count(*) FROM vehicles WHERE postal_code IS NULL
    UNION ALL SELECT 'vehicles', 'not_null', 'vin', count(*) FROM vehicles WHERE vin IS NULL
    UNION ALL SELECT 'cafv_eligibility', 'prefix', 'cafv_id', count(*) FROM cafv_eligibility WHERE cafv_id IS NOT NULL AND NOT starts_with(cafv_id, 'cafv')
    UNION ALL SELECT 'utility_companies', 'prefix', 'utility_company_id', count(*) FROM utility_companies WHERE utility_company_id IS NOT NULL AND NOT starts_with(utility_company_id, 'uc')
    UNION ALL SELECT 'vehicle_types', 'prefix', 'vehicle_type_id', count(*) FROM vehicle_types WHERE vehicle_type_id IS NOT NULL AND NOT starts_with(vehicle_type_id, 'vm')
    UNION ALL SELECT 'vehicles', 'prefix', 'vehicle_type_id', count(*) FROM vehicles WHERE vehicle_type_id IS NOT NULL AND NOT starts_with(vehicle_type_id, 'vm')
    UNION ALL SELECT 'vehicles', 'prefix', 'utility_company_id', count(*) FROM vehicles WHERE utility_company_id IS NOT NULL AND NOT starts_with(utility_company_id, 'uc')
    UNION ALL SELECT 'vehicles', 'prefix', 'cafv_id', count(*) FROM vehicles WHERE cafv_id IS NOT NULL AND NOT starts_with(cafv_id, 'cafv')
    UNION ALL SELECT 'vehicles', 'prefix', 'vin', count(*) FROM vehicles WHERE vin IS NOT NULL AND NOT starts_with(vin, 'xxxxxx')
    UNION ALL SELECT 'cafv_eligibility', 'width', 'cafv_id', count(*) FROM cafv_eligibility WHERE cafv_id IS NOT NULL AND length(cafv_id) > 5
    UNION ALL SELECT 'utility_companies', 'width', 'utility_company_id', count(*) FROM utility_companies WHERE utility_company_id IS NOT NULL AND length(utility_company_id) > 5
    UNION ALL SELECT 'county_income', 'width', 'fips_code', count(*) FROM county_income WHERE fips_code IS NOT NULL AND length(fips_code) > 5
    UNION ALL SELECT 'county_income', 'width', 'income_year', count(*) FROM county_income WHERE income_year IS NOT NULL AND length(income_year) > 4
    UNION ALL SELECT 'county_income', 'width', 'percapita_income', count(*) FROM county_income WHERE percapita_income IS NOT NULL AND abs(percapita_income) >= 100000000
    UNION ALL SELECT 'location_info', 'width', 'postal_code', count(*) FROM location_info WHERE postal_code IS NOT NULL AND length(postal_code) > 5
    UNION ALL SELECT 'location_info', 'width', 'fips_code', count(*) FROM location_info WHERE fips_code IS NOT NULL AND length(fips_code) > 5
    UNION ALL SELECT 'location_info', 'width', 'state', count(*) FROM location_info WHERE state IS NOT NULL AND length(state) > 2
    UNION ALL SELECT 'location_info', 'width', 'latitude', count(*) FROM location_info WHERE latitude IS NOT NULL AND abs(latitude) >= 10000
    UNION ALL SELECT 'location_info', 'width', 'longitude', count(*) FROM location_info WHERE longitude IS NOT NULL AND abs(longitude) >= 10000
    UNION ALL SELECT 'vehicle_types', 'width', 'vehicle_type_id', count(*) FROM vehicle_types WHERE vehicle_type_id IS NOT NULL AND length(vehicle_type_id) > 6
    UNION ALL SELECT 'vehicle_types', 'width', 'model_year', count(*) FROM vehicle_types WHERE model_year IS NOT NULL AND length(model_year) > 4
    UNION ALL SELECT 'vehicles', 'width', 'dol_vehicle_id', count(*) FROM vehicles WHERE dol_vehicle_id IS NOT NULL AND length(dol_vehicle_id) > 9
    UNION ALL SELECT 'vehicles', 'width', 'vehicle_type_id', count(*) FROM vehicles WHERE vehicle_type_id IS NOT NULL AND length(vehicle_type_id) > 6
    UNION ALL SELECT 'vehicles', 'width', 'postal_code', count(*) FROM vehicles WHERE postal_code IS NOT NULL AND length(postal_code) > 5
    UNION ALL SELECT 'vehicles', 'width', 'fips_code', count(*) FROM vehicles WHERE fips_code IS NOT NULL AND length(fips_code) > 5
    UNION ALL SELECT 'vehicles', 'width', 'utility_company_id', count(*) FROM vehicles WHERE utility_company_id IS NOT NULL AND length(utility_company_id) > 5
    UNION ALL SELECT 'vehicles', 'width', 'cafv_id', count(*) FROM vehicles WHERE cafv_id IS NOT NULL AND length(cafv_id) > 5
    UNION ALL SELECT 'vehicles', 'width', 'vin', count(*) FROM vehicles WHERE vin IS NOT NULL AND length(vin) > 10
    UNION ALL SELECT 'vehicles', 'width', 'electric_range', count(*) FROM vehicles WHERE electric_range IS NOT NULL AND abs(electric_range) >= 1000000000
    UNION ALL SELECT 'vehicles', 'width', 'base_msrp', count(*) FROM vehicles WHERE base_msrp IS NOT NULL AND abs(base_msrp) >= 100000000
) AS c(table_name, rule, column_name, violations)
USING (table_name, rule, column_name)
