-- uses: warehouse
SELECT * FROM county_income
