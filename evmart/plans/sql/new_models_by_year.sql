-- uses: warehouse
SELECT make, model, first_model_year,
       (SELECT count(*) FROM fact_type f WHERE f.make IS NOT DISTINCT FROM g.make
          AND f.model IS NOT DISTINCT FROM g.model AND f.model_year = g.first_model_year) AS first_year_vehicles
FROM (SELECT make, model, min(model_year) AS first_model_year FROM fact_type GROUP BY make, model) g
