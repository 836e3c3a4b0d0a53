-- uses: warehouse
SELECT source_file, source_line, dol_vehicle_id, county, state
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM income i WHERE i.county = c.county AND i.state = c.state)
