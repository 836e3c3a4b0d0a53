-- uses: warehouse
, figures AS (
    SELECT line_code, lpad(e.GeoFips, 5, '0') AS fips_code, max(TRY_CAST(trim(e.DataValue) AS BIGINT)) AS figure
    FROM (
        SELECT line_code, unnest(data) AS e FROM (
            SELECT * FROM responses WHERE data IS NOT NULL AND request_year = '2022'
            QUALIFY row_number() OVER (PARTITION BY line_code ORDER BY fetched_at DESC, response_id DESC) = 1
        )
    )
    WHERE e.TimePeriod = '2022' GROUP BY ALL HAVING figure IS NOT NULL
),
counted AS (SELECT fips_code, count(DISTINCT dol_vehicle_id) AS n FROM vehicles GROUP BY fips_code),
people AS (
    SELECT p.fips_code, p.figure AS percapita_dollars, 1000.0::DOUBLE * t.figure / NULLIF(p.figure, 0) AS residents
    FROM figures p JOIN figures t ON t.fips_code = p.fips_code AND t.line_code = 1 AND p.line_code = 3
)
SELECT fips_code, percapita_dollars, residents, coalesce(n, 0) AS vehicle_count,
       1000.0::DOUBLE * coalesce(n, 0) / NULLIF(residents, 0) AS vehicles_per_1000
FROM people LEFT JOIN counted USING (fips_code)
