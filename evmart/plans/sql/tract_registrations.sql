-- uses: warehouse
SELECT census_tract_2020, count(*) AS vehicle_count, count(DISTINCT (make, model)) AS distinct_models
FROM clean GROUP BY census_tract_2020
