-- uses: warehouse
SELECT dol_vehicle_id, vin,
       CASE WHEN vin IS NULL THEN 'null' WHEN NOT starts_with(vin, 'xxxxxx') THEN 'unmasked' ELSE 'length' END AS problem
FROM vehicles
WHERE vin IS NULL OR NOT starts_with(vin, 'xxxxxx') OR length(vin) <> 10
