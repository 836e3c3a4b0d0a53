-- uses: warehouse
, latest AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY source_file DESC, source_line DESC) = 1
),
by_zip AS (SELECT *, count(*) OVER (PARTITION BY postal_code, model_year, make, model) AS n FROM latest),
by_county AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY state, county, model_year, make, model) AS n) FROM by_zip WHERE n < 5
),
by_state AS (SELECT * REPLACE (count(*) OVER (PARTITION BY state, model_year, make, model) AS n) FROM by_county WHERE n < 5)
SELECT 'zip' AS level, postal_code, NULL AS state, NULL AS county, model_year, make, model, count(*) AS vehicle_count
FROM by_zip WHERE n >= 5 GROUP BY ALL
UNION ALL
SELECT 'county', NULL, state, county, model_year, make, model, count(*) FROM by_county WHERE n >= 5 GROUP BY ALL
UNION ALL
SELECT 'state', NULL, state, NULL, model_year, make, model, count(*) FROM by_state WHERE n >= 5 GROUP BY ALL
UNION ALL
SELECT 'none', NULL, NULL, NULL, NULL, NULL, NULL, count(*) FROM by_state WHERE n < 5 HAVING count(*) > 0
