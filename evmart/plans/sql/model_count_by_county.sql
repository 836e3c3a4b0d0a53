-- uses: warehouse
SELECT county, count(*) AS vehicle_count FROM fact_location_type
WHERE model = 'CYBERTRUCK' AND state = 'WA' GROUP BY county
