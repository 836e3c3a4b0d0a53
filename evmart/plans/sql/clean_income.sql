-- uses: warehouse
SELECT fips_code, income_year, percapita_income, county, state FROM income
