-- uses: warehouse
SELECT concat_ws(' ', model_year, make, model) AS vehicle_name,
       CAST(sum(electric_range) AS DOUBLE) / count(electric_range) AS average_range
FROM fact_type WHERE electric_range > 0
GROUP BY 1 ORDER BY average_range DESC, vehicle_name LIMIT 10
