-- uses: warehouse
, counted AS (
    SELECT line_code, request_year, fetched_at, data,
           lead(fetched_at) OVER (PARTITION BY line_code, request_year ORDER BY fetched_at) AS next_fetch,
           row_number() OVER (PARTITION BY line_code, request_year ORDER BY fetched_at) AS place
    FROM (
        SELECT * FROM responses WHERE data IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY line_code, request_year, fetched_at ORDER BY response_id DESC) = 1
    )
),
stated AS (
    SELECT line_code, request_year, fetched_at, next_fetch, place,
           CASE WHEN length(e.GeoFips) >= 5 THEN e.GeoFips ELSE lpad(e.GeoFips, 5, '0') END AS fips_code, max(e.DataValue) AS value
    FROM (SELECT *, unnest(data) AS e FROM counted) WHERE e.GeoFips IS NOT NULL GROUP BY ALL
),
runs AS (  -- places less row numbers stay the same as long as equal statements follow each other
    SELECT *, place - row_number() OVER (PARTITION BY line_code, request_year, fips_code, value ORDER BY place) AS run FROM stated
)
SELECT line_code, request_year AS income_year, fips_code, value, min(fetched_at) AS known_from, arg_max_null(next_fetch, place) AS known_until
FROM runs GROUP BY line_code, request_year, fips_code, value, run
