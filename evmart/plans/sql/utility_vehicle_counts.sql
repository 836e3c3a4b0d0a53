-- uses: warehouse
SELECT u.utility_company_id, u.utility_company_name,
       (SELECT count(*) FROM vehicles v WHERE v.utility_company_id = u.utility_company_id) AS vehicle_count
FROM utility_companies u
