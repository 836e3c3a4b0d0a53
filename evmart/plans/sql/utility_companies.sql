-- uses: warehouse
SELECT * FROM utility_companies
