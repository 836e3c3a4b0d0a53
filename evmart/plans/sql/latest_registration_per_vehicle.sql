SELECT dol_vehicle_id, source_file, source_line, vin_1_10, county, city, state, postal_code, model_year,
       make, model, electric_vehicle_type, cafv_eligibility, electric_range, base_msrp, legislative_district,
       vehicle_location, electric_utility, census_tract_2020
FROM (
    SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY source_file DESC, source_line DESC) AS rn
    FROM registrations
) WHERE rn = 1
