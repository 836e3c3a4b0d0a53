-- The cleaned inputs and the six warehouse tables for income year 2022, line code 1.
WITH
params AS (
    SELECT r.response_id,
           max(CASE WHEN upper(p.ParameterName) = 'LINECODE' THEN TRY_CAST(p.ParameterValue AS INTEGER) END) AS line_code,
           max(CASE WHEN upper(p.ParameterName) = 'YEAR' THEN trim(p.ParameterValue) END) AS request_year
    FROM income_responses r, unnest(r.BEAAPI.Request.RequestParam) AS u(p)
    GROUP BY r.response_id
),
responses AS (
    SELECT r.response_id, r.fetched_at, p.line_code, p.request_year, r.BEAAPI.Results.Data AS data,
           r.BEAAPI.Results.Error AS error
    FROM income_responses r LEFT JOIN params p USING (response_id)
),
chosen AS (
    SELECT * FROM responses
    WHERE data IS NOT NULL AND request_year = '2022' AND line_code = 1
    ORDER BY fetched_at DESC, response_id DESC
    LIMIT 1
),
income_raw AS (
    SELECT unnest(data) AS e FROM chosen
),
income AS (
    SELECT CASE WHEN length(e.GeoFips) >= 5 THEN e.GeoFips ELSE lpad(e.GeoFips, 5, '0') END AS fips_code,
           e.TimePeriod AS income_year,
           CAST(CAST(CAST(trim(e.DataValue) AS BIGINT) AS DECIMAL(20, 0)) / 100 AS DECIMAL(10, 2)) AS percapita_income,
           NULLIF(regexp_extract(e.GeoName, '^([^,]+)', 1), '') AS county,
           regexp_replace(rtrim(NULLIF(regexp_extract(e.GeoName, ',([^,]+)$', 1), ''), '*'), '^\s+', '') AS state
    FROM income_raw
    WHERE e.TimePeriod = '2022'
),
lines AS (
    SELECT DISTINCT * FROM registrations WHERE postal_code IS NOT NULL
),
clean AS (
    SELECT source_file, source_line,
           CAST(dol_vehicle_id AS VARCHAR) AS dol_vehicle_id,
           CASE WHEN length(vin_1_10) >= 6 THEN 'xxxxxx' || substr(vin_1_10, 7) ELSE vin_1_10 END AS vin,
           county, city, state,
           CAST(CAST(postal_code AS BIGINT) AS VARCHAR) AS postal_code,
           CAST(model_year AS VARCHAR) AS model_year,
           make, model,
           electric_vehicle_type AS ev_type,
           cafv_eligibility,
           CAST(electric_range AS DECIMAL(10, 1)) AS electric_range,
           CAST(base_msrp AS DECIMAL(10, 2)) AS base_msrp,
           COALESCE(CAST(legislative_district AS VARCHAR), '') AS legislative_district,
           TRY_CAST(NULLIF(regexp_extract(vehicle_location, '(-[0-9]+\.[0-9]+)', 1), '') AS DECIMAL(10, 6)) AS longitude,
           TRY_CAST(NULLIF(regexp_extract(vehicle_location, ' ([0-9]+\.[0-9]+)', 1), '') AS DECIMAL(10, 6)) AS latitude,
           electric_utility AS utility,
           CAST(census_tract_2020 AS VARCHAR) AS census_tract_2020
    FROM lines
),
enriched AS (
    SELECT c.*, i.fips_code, i.income_year, i.percapita_income
    FROM clean c JOIN income i ON c.county = i.county AND c.state = i.state
),
location_info AS (
    SELECT postal_code, fips_code, county, city, state, legislative_district, latitude, longitude, census_tract_2020
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY postal_code
            ORDER BY source_file, source_line, fips_code NULLS FIRST, county NULLS FIRST, city NULLS FIRST,
                     state NULLS FIRST, legislative_district NULLS FIRST, latitude NULLS FIRST,
                     longitude NULLS FIRST, census_tract_2020 NULLS FIRST
        ) AS rn
        FROM enriched
    ) WHERE rn = 1
),
type_first AS (
    SELECT model_year, make, model, ev_type, min({'source_file': source_file, 'source_line': source_line}) AS f
    FROM clean GROUP BY ALL
),
vehicle_types AS (
    SELECT printf('vm%04d', row_number() OVER (
               ORDER BY model_year NULLS LAST, make NULLS LAST, model NULLS LAST, f.source_file, f.source_line
           )) AS vehicle_type_id,
           model_year, make, model, ev_type
    FROM type_first
),
cafv_first AS (
    SELECT cafv_eligibility, min({'source_file': source_file, 'source_line': source_line}) AS f FROM clean GROUP BY ALL
),
cafv_eligibility AS (
    SELECT 'cafv' || CAST(row_number() OVER (ORDER BY f.source_file, f.source_line) AS VARCHAR) AS cafv_id,
           cafv_eligibility
    FROM cafv_first
),
utility_first AS (
    SELECT utility, min({'source_file': source_file, 'source_line': source_line}) AS f FROM clean GROUP BY ALL
),
utility_companies AS (
    SELECT printf('uc%03d', row_number() OVER (ORDER BY f.source_file, f.source_line)) AS utility_company_id,
           utility AS utility_company_name
    FROM utility_first
),
county_income AS (
    SELECT fips_code, income_year, percapita_income FROM income
),
vehicles AS (
    SELECT e.dol_vehicle_id, t.vehicle_type_id, e.postal_code, e.fips_code, u.utility_company_id, k.cafv_id,
           e.vin, e.electric_range, e.base_msrp
    FROM enriched e
    JOIN vehicle_types t
      ON e.model_year IS NOT DISTINCT FROM t.model_year AND e.make IS NOT DISTINCT FROM t.make
     AND e.model IS NOT DISTINCT FROM t.model AND e.ev_type IS NOT DISTINCT FROM t.ev_type
    JOIN cafv_eligibility k ON e.cafv_eligibility IS NOT DISTINCT FROM k.cafv_eligibility
    JOIN utility_companies u ON e.utility IS NOT DISTINCT FROM u.utility_company_name
),
fact_location_type AS (
    SELECT v.*, l.county, l.city, l.state, l.legislative_district, l.latitude, l.longitude,
           t.model_year, t.make, t.model, t.ev_type
    FROM vehicles v
    JOIN location_info l ON v.postal_code = l.postal_code
    JOIN vehicle_types t ON v.vehicle_type_id = t.vehicle_type_id
),
fact_type AS (
    SELECT v.*, t.model_year, t.make, t.model, t.ev_type
    FROM vehicles v JOIN vehicle_types t ON v.vehicle_type_id = t.vehicle_type_id
),
