-- uses: warehouse
SELECT make, count(*) AS vehicles, min(electric_range) AS min_range, max(electric_range) AS max_range,
       CAST(sum(electric_range) AS DOUBLE) / count(*) AS mean_range,
       CAST(quantile_cont(electric_range, 0.5) AS DOUBLE) AS median_range
FROM fact_type WHERE electric_range > 0 GROUP BY make
