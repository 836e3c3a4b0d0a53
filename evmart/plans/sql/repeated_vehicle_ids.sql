SELECT dol_vehicle_id, count(*) AS lines,
       count(DISTINCT (vin_1_10, county, city, state, postal_code, model_year, make, model, electric_vehicle_type,
                       cafv_eligibility, electric_range, base_msrp, legislative_district, vehicle_location,
                       electric_utility, census_tract_2020)) AS distinct_contents,
       min({'source_file': source_file, 'source_line': source_line}).source_file AS first_file,
       min({'source_file': source_file, 'source_line': source_line}).source_line AS first_line
FROM (SELECT DISTINCT * FROM registrations)
GROUP BY dol_vehicle_id HAVING count(*) >= 2
