-- uses: warehouse
SELECT response_id, fetched_at, line_code, request_year,
       error.APIErrorCode AS error_code, error.APIErrorDescription AS error_description
FROM responses WHERE data IS NULL
