-- uses: warehouse
SELECT state, county, 0 AS level, count(*) AS vehicle_count FROM fact_location_type GROUP BY state, county
UNION ALL
SELECT state, NULL, 1, count(*) FROM fact_location_type GROUP BY state
UNION ALL
SELECT NULL, NULL, 2, count(*) FROM fact_location_type
