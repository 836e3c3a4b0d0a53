WITH
-- Lines of the sample tables have tracts and values that fit; only earlier lines of a vehicle are set aside.
chosen AS (
    SELECT BEAAPI.Results.Data AS data FROM income_responses
    WHERE BEAAPI.Results.Data IS NOT NULL
      AND len(list_filter(BEAAPI.Request.RequestParam, lambda p: upper(p.ParameterName) = 'YEAR' AND trim(p.ParameterValue) = '2022')) > 0
      AND len(list_filter(BEAAPI.Request.RequestParam, lambda p: upper(p.ParameterName) = 'LINECODE' AND p.ParameterValue = '1')) > 0
    ORDER BY fetched_at DESC, response_id DESC LIMIT 1
),
places AS (
    SELECT DISTINCT regexp_extract(e.GeoName, '^([^,]+)', 1) AS county,
           ltrim(rtrim(regexp_extract(e.GeoName, ',([^,]+)$', 1), '*')) AS state
    FROM (SELECT unnest(data) AS e FROM chosen) WHERE e.TimePeriod = '2022'
),
matched AS (
    SELECT DISTINCT source_file, source_line, dol_vehicle_id, vin_1_10, census_tract_2020
    FROM registrations JOIN places USING (county, state) WHERE postal_code IS NOT NULL
)
SELECT source_file, source_line, dol_vehicle_id, 'superseded' AS reason FROM matched
QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY source_file DESC, source_line DESC) > 1
