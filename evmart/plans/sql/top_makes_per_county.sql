-- uses: warehouse
SELECT state, county, CAST(rank AS INTEGER) AS rank, make, vehicle_count FROM (
    SELECT state, county, make, vehicle_count,
           row_number() OVER (PARTITION BY state, county ORDER BY vehicle_count DESC, make NULLS LAST) AS rank
    FROM (SELECT state, county, make, count(*) AS vehicle_count FROM fact_location_type GROUP BY ALL)
) WHERE rank <= 3
