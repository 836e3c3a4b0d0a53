-- uses: warehouse
SELECT * FROM vehicle_types
