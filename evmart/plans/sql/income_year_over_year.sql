-- uses: warehouse
SELECT c.fips_code, c.income_year, c.income, p.income AS previous_income,
       CASE WHEN c.income IS NOT NULL AND p.income IS NOT NULL AND p.income <> 0
            THEN CAST(c.income - p.income AS DOUBLE) / CAST(p.income AS DOUBLE) END AS change_ratio
FROM (
    SELECT fips_code, income_year, max(income) AS income FROM (
        SELECT DISTINCT CASE WHEN length(e.GeoFips) >= 5 THEN e.GeoFips ELSE lpad(e.GeoFips, 5, '0') END AS fips_code,
               e.TimePeriod AS income_year,
               CASE WHEN regexp_full_match(trim(e.DataValue), '[-+]?[0-9]+')
                    THEN CAST(CAST(trim(e.DataValue) AS DECIMAL(38, 0)) / 100 AS DECIMAL(10, 2)) END AS income
        FROM (SELECT *, row_number() OVER (PARTITION BY line_code, request_year ORDER BY fetched_at DESC, response_id DESC) AS rn
              FROM responses WHERE data IS NOT NULL AND line_code = 1) r, unnest(r.data) AS u(e)
        WHERE r.rn = 1
    ) GROUP BY fips_code, income_year
) c
LEFT JOIN (
    SELECT fips_code, income_year, max(income) AS income FROM (
        SELECT DISTINCT CASE WHEN length(e.GeoFips) >= 5 THEN e.GeoFips ELSE lpad(e.GeoFips, 5, '0') END AS fips_code,
               e.TimePeriod AS income_year,
               CASE WHEN regexp_full_match(trim(e.DataValue), '[-+]?[0-9]+')
                    THEN CAST(CAST(trim(e.DataValue) AS DECIMAL(38, 0)) / 100 AS DECIMAL(10, 2)) END AS income
        FROM (SELECT *, row_number() OVER (PARTITION BY line_code, request_year ORDER BY fetched_at DESC, response_id DESC) AS rn
              FROM responses WHERE data IS NOT NULL AND line_code = 1) r, unnest(r.data) AS u(e)
        WHERE r.rn = 1
    ) GROUP BY fips_code, income_year
) p ON p.fips_code = c.fips_code AND CAST(p.income_year AS INTEGER) = CAST(c.income_year AS INTEGER) - 1
