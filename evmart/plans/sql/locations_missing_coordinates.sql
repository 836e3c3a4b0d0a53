-- uses: warehouse
SELECT postal_code, county, city FROM location_info
WHERE latitude IS NULL OR longitude IS NULL
