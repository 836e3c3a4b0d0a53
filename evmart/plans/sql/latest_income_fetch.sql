-- uses: warehouse
SELECT line_code, request_year AS income_year, response_id, fetched_at, fetches FROM (
    SELECT *, row_number() OVER (PARTITION BY line_code, request_year ORDER BY fetched_at DESC, response_id DESC) AS rn,
           count(*) OVER (PARTITION BY line_code, request_year) AS fetches
    FROM responses WHERE data IS NOT NULL
) WHERE rn = 1
