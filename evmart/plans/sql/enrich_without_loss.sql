-- uses: warehouse
, once AS (SELECT DISTINCT source_file, source_line, dol_vehicle_id, county, state, census_tract_2020 FROM registrations),
exact AS (
    SELECT county, state, min(fips_code) AS fips_code FROM income GROUP BY county, state HAVING count(DISTINCT fips_code) = 1
),
near AS (
    SELECT lower(nfc_normalize(trim(county))) AS county, lower(nfc_normalize(trim(state))) AS state, min(fips_code) AS fips_code
    FROM income GROUP BY 1, 2 HAVING count(DISTINCT fips_code) = 1
),
placed AS (
    SELECT o.*, e.fips_code AS exact, n.fips_code AS near,
           (SELECT CASE WHEN count(DISTINCT fips_code) = 1 THEN min(fips_code) END FROM income
            WHERE starts_with(lpad(CAST(o.census_tract_2020 AS VARCHAR), 11, '0'), fips_code)) AS tract
    FROM once o
    LEFT JOIN exact e ON o.county = e.county AND o.state = e.state
    LEFT JOIN near n ON lower(nfc_normalize(trim(o.county))) = n.county AND lower(nfc_normalize(trim(o.state))) = n.state
),
largest AS (SELECT fips_code, max(percapita_income) AS percapita_income FROM income GROUP BY fips_code)
SELECT source_file, source_line, dol_vehicle_id, fips_code, percapita_income,
       CASE WHEN exact IS NOT NULL THEN 'exact' WHEN near IS NOT NULL THEN 'near'
            WHEN tract IS NOT NULL THEN 'tract' ELSE 'none' END AS matched_by
FROM (SELECT *, coalesce(exact, near, tract) AS fips_code FROM placed) LEFT JOIN largest USING (fips_code)
