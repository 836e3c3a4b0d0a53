-- uses: warehouse
SELECT * FROM vehicle_types WHERE make = 'FORD'
