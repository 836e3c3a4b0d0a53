-- uses: warehouse
SELECT model_year, count(*) AS priced_vehicles, CAST(sum(base_msrp) AS DOUBLE) / count(*) AS mean_msrp,
       max(base_msrp) AS max_msrp
FROM fact_type WHERE base_msrp > 0 GROUP BY model_year
