-- uses: warehouse
SELECT state, county, make, vehicle_count,
       CAST(vehicle_count AS DOUBLE) / sum(vehicle_count) OVER (PARTITION BY state, county) AS share
FROM (SELECT state, county, make, count(*) AS vehicle_count FROM fact_location_type GROUP BY ALL)
