-- uses: warehouse
SELECT v.dol_vehicle_id, v.postal_code, v.fips_code
FROM vehicles v JOIN utility_companies u ON v.utility_company_id = u.utility_company_id
WHERE u.utility_company_name IS NULL
