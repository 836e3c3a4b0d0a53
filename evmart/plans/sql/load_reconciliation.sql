-- uses: warehouse
, once AS (
    SELECT source_file, source_line, any_value(postal_code) AS zip, any_value(census_tract_2020) AS tract,
           any_value(county) AS county, any_value(state) AS state, count(*) AS copies
    FROM registrations GROUP BY source_file, source_line
),
matched AS (
    SELECT o.*, (SELECT count(*) FROM income i WHERE i.county = o.county AND i.state = o.state) AS matches FROM once o
)
SELECT source_file, sum(copies) AS rows_read, sum(copies - 1) AS repeated_rows,
       (SELECT count(*) FROM range(2, max(source_line) + 1) r(n)
        WHERE n NOT IN (SELECT source_line FROM once o WHERE o.source_file = m.source_file)) AS missing_lines,
       count(*) FILTER (zip IS NULL) AS no_zip,
       count(*) FILTER (zip IS NOT NULL AND tract IS NULL) AS no_tract,
       count(*) FILTER (zip IS NOT NULL AND tract IS NOT NULL AND matches = 0) AS no_income,
       count(*) FILTER (zip IS NOT NULL AND tract IS NOT NULL AND matches > 0) AS loadable_lines,
       coalesce(sum(matches) FILTER (zip IS NOT NULL AND tract IS NOT NULL), 0) AS fact_rows
FROM matched m GROUP BY source_file
