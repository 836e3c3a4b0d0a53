-- uses: warehouse
SELECT model_year, vehicle_count,
       sum(vehicle_count) OVER (ORDER BY model_year NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM (SELECT model_year, count(*) AS vehicle_count FROM fact_type GROUP BY model_year)
