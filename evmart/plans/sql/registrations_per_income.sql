-- uses: warehouse
SELECT c.fips_code, c.percapita_income,
       (SELECT count(*) FROM vehicles v WHERE v.fips_code = c.fips_code) AS vehicle_count
FROM (SELECT DISTINCT fips_code, percapita_income FROM county_income) c
