-- uses: warehouse
SELECT r.response_id, r.fetched_at, r.line_code, r.request_year,
       e.Code AS code, e.GeoFips AS geo_fips, e.GeoName AS geo_name, e.TimePeriod AS time_period,
       e.CL_UNIT AS cl_unit, e.UNIT_MULT AS unit_mult, e.DataValue AS data_value, e.NoteRef AS note_ref
FROM responses r, unnest(r.data) AS u(e)
WHERE r.data IS NOT NULL
