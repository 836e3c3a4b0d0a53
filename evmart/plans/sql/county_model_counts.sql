-- uses: warehouse
SELECT state, county, model, count(*) AS vehicle_count FROM fact_location_type GROUP BY ALL
