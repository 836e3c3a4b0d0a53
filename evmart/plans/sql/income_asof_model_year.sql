-- uses: warehouse
SELECT g.county, g.state, g.model_year, g.vehicle_count,
       CAST(b.year AS VARCHAR) AS income_year, CAST(b.income AS DECIMAL(10, 2)) AS percapita_income
FROM (SELECT county, state, model_year, count(*) AS vehicle_count FROM clean
      WHERE county IS NOT NULL AND state IS NOT NULL GROUP BY ALL) g
LEFT JOIN LATERAL (
    SELECT h.year, h.income FROM (
        SELECT county, state, year, max(income) AS income FROM (
            SELECT NULLIF(regexp_extract(e.GeoName, '^([^,]+)', 1), '') AS county,
                   regexp_replace(rtrim(NULLIF(regexp_extract(e.GeoName, ',([^,]+)$', 1), ''), '*'), '^\s+', '') AS state,
                   CAST(e.TimePeriod AS INTEGER) AS year,
                   CAST(CAST(trim(e.DataValue) AS DECIMAL(38, 0)) / 100 AS DECIMAL(20, 2)) AS income
            FROM (SELECT *, row_number() OVER (PARTITION BY line_code, request_year ORDER BY fetched_at DESC, response_id DESC) AS rn
                  FROM responses WHERE data IS NOT NULL AND line_code = 1) r, unnest(r.data) AS u(e)
            WHERE r.rn = 1 AND e.TimePeriod = r.request_year AND regexp_full_match(trim(e.DataValue), '[-+]?[0-9]+')
        ) WHERE county IS NOT NULL AND state IS NOT NULL GROUP BY ALL
    ) h
    WHERE h.county = g.county AND h.state = g.state AND h.year <= CAST(g.model_year AS INTEGER)
    ORDER BY h.year DESC LIMIT 1
) b ON true
