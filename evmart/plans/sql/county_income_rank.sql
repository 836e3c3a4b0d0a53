-- uses: warehouse
SELECT fips_code, county, state, percapita_income,
       CAST(rank() OVER (PARTITION BY state ORDER BY percapita_income DESC NULLS LAST) AS INTEGER) AS income_rank,
       (SELECT count(*) FROM vehicles v WHERE v.fips_code = c.fips_code) AS vehicle_count
FROM (SELECT DISTINCT fips_code, county, state, percapita_income FROM income WHERE state IS NOT NULL) c
