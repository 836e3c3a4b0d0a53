-- uses: warehouse
SELECT vehicle_type_id, electric_range, model_year, make, model FROM fact_type WHERE electric_range > 0
