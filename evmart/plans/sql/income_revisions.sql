-- uses: warehouse
SELECT line_code, income_year, fips_code, first_value, latest_value FROM (
    SELECT COALESCE(a.line_code, b.line_code) AS line_code, COALESCE(a.income_year, b.income_year) AS income_year,
           COALESCE(a.fips_code, b.fips_code) AS fips_code, a.v AS first_value, b.v AS latest_value
    FROM (
        SELECT DISTINCT r.line_code, r.request_year AS income_year,
               CASE WHEN length(e.GeoFips) >= 5 THEN e.GeoFips ELSE lpad(e.GeoFips, 5, '0') END AS fips_code, e.DataValue AS v
        FROM (SELECT *, row_number() OVER (PARTITION BY line_code, request_year ORDER BY fetched_at, response_id) AS rn,
                     count(*) OVER (PARTITION BY line_code, request_year) AS n
              FROM responses WHERE data IS NOT NULL) r, unnest(r.data) AS u(e)
        WHERE r.rn = 1 AND r.n >= 2
    ) a
    FULL OUTER JOIN (
        SELECT DISTINCT r.line_code, r.request_year AS income_year,
               CASE WHEN length(e.GeoFips) >= 5 THEN e.GeoFips ELSE lpad(e.GeoFips, 5, '0') END AS fips_code, e.DataValue AS v
        FROM (SELECT *, row_number() OVER (PARTITION BY line_code, request_year ORDER BY fetched_at DESC, response_id DESC) AS rn,
                     count(*) OVER (PARTITION BY line_code, request_year) AS n
              FROM responses WHERE data IS NOT NULL) r, unnest(r.data) AS u(e)
        WHERE r.rn = 1 AND r.n >= 2
    ) b ON a.line_code = b.line_code AND a.income_year = b.income_year AND a.fips_code = b.fips_code
) WHERE first_value IS DISTINCT FROM latest_value
