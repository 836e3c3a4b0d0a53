-- uses: warehouse
SELECT state, city, count(*) AS vehicle_count, count(DISTINCT postal_code) AS zip_codes
FROM clean GROUP BY state, city
