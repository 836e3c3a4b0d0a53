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
banded AS (
    SELECT fips_code, figure,
           CAST(1 + 5 * (row_number() OVER (ORDER BY figure, fips_code) - 1) // count(*) OVER () AS INT) AS band
    FROM figures WHERE line_code = 3
),
sold AS (SELECT b.band, f.fips_code, f.make FROM fact_type f JOIN banded b USING (fips_code)),
counties AS (SELECT band, fips_code, count(*) AS n FROM sold GROUP BY ALL),
makes AS (SELECT DISTINCT band, make FROM sold)
SELECT c.fips_code, m.make,
       (SELECT count(*) FROM sold s WHERE s.fips_code = c.fips_code AND s.make IS NOT DISTINCT FROM m.make) AS vehicle_count,
       c.n * (SELECT count(*) FILTER (s.make IS NOT DISTINCT FROM m.make)::DOUBLE / nullif(count(*), 0)
              FROM sold s WHERE s.band = c.band AND s.fips_code <> c.fips_code) AS expected_count
FROM counties c JOIN makes m USING (band)
