-- uses: warehouse
SELECT 'county_income' AS table_name, 'income_year' AS column_name, count(*) FILTER (WHERE income_year IS NULL) AS null_rows, true AS blocking FROM county_income
UNION ALL SELECT 'location_info', 'county', count(*) FILTER (WHERE county IS NULL), true FROM location_info
UNION ALL SELECT 'location_info', 'city', count(*) FILTER (WHERE city IS NULL), false FROM location_info
UNION ALL SELECT 'location_info', 'state', count(*) FILTER (WHERE state IS NULL), true FROM location_info
UNION ALL SELECT 'location_info', 'latitude', count(*) FILTER (WHERE latitude IS NULL), false FROM location_info
UNION ALL SELECT 'location_info', 'longitude', count(*) FILTER (WHERE longitude IS NULL), false FROM location_info
UNION ALL SELECT 'vehicle_types', 'model_year', count(*) FILTER (WHERE model_year IS NULL), true FROM vehicle_types
UNION ALL SELECT 'vehicle_types', 'make', count(*) FILTER (WHERE make IS NULL), false FROM vehicle_types
UNION ALL SELECT 'vehicle_types', 'model', count(*) FILTER (WHERE model IS NULL), false FROM vehicle_types
UNION ALL SELECT 'vehicles', 'vehicle_type_id', count(*) FILTER (WHERE vehicle_type_id IS NULL), true FROM vehicles
UNION ALL SELECT 'vehicles', 'postal_code', count(*) FILTER (WHERE postal_code IS NULL), true FROM vehicles
UNION ALL SELECT 'vehicles', 'vin', count(*) FILTER (WHERE vin IS NULL), true FROM vehicles
