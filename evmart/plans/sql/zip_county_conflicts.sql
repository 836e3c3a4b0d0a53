-- uses: warehouse
SELECT e.source_file, e.source_line, e.postal_code, e.fips_code AS vehicle_fips, l.fips_code AS zip_fips
FROM enriched e JOIN location_info l ON e.postal_code = l.postal_code
WHERE e.fips_code IS DISTINCT FROM l.fips_code
