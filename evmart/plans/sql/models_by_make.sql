-- uses: warehouse
SELECT DISTINCT model_year, make, model FROM vehicle_types WHERE make = 'TESLA'
