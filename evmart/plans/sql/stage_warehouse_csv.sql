-- uses: warehouse
SELECT 'cafv_eligibility' AS table_name, 'csfv_eligibility.csv' AS file_name,
       'CAFV Eligibility ID,Clean Alternative Fuel Vehicle (CAFV) Eligibility' AS header,
       (SELECT count(*) FROM cafv_eligibility) AS data_rows
UNION ALL SELECT 'utility_companies', 'utilities.csv', 'Electric Company ID,Electric Utility',
       (SELECT count(*) FROM utility_companies)
UNION ALL SELECT 'county_income', 'income_data.csv', 'FIPS code,Income Year,PerCapita Income',
       (SELECT count(*) FROM county_income)
UNION ALL SELECT 'location_info', 'location.csv',
       'Postal Code,FIPS code,County,City,State,Legislative District,Latitude,Longitude,2020 Census Tract',
       (SELECT count(*) FROM location_info)
UNION ALL SELECT 'vehicle_types', 'vehicle_types.csv', 'Vehicle Type ID,Model Year,Make,Model,Electric Vehicle Type',
       (SELECT count(*) FROM vehicle_types)
UNION ALL SELECT 'vehicles', 'vehicle.csv',
       'DOL Vehicle ID,Vehicle Type ID,Postal Code,FIPS code,Electric Company ID,CAFV Eligibility ID,VIN (1-10),Electric Range,Base MSRP',
       (SELECT count(*) FROM vehicles)
