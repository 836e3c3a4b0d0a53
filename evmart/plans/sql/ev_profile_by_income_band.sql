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
bought AS (SELECT b.band, f.* FROM fact_type f JOIN banded b USING (fips_code)),
makes AS (
    SELECT band, make FROM bought GROUP BY band, make
    QUALIFY row_number() OVER (PARTITION BY band ORDER BY count(*) DESC, make NULLS LAST) = 1
),
profile AS (
    SELECT band, count(*) AS n, avg(CAST(coalesce(contains(ev_type, '(BEV)'), false) AS INT)) AS bev_share,
           sum(electric_range) FILTER (electric_range > 0)::DOUBLE / count(*) FILTER (electric_range > 0) AS mean_range
    FROM bought GROUP BY band
)
SELECT b.band, count(*) AS counties, min(figure) AS min_income, max(figure) AS max_income,
       any_value(coalesce(n, 0)) AS vehicle_count, any_value(bev_share) AS bev_share,
       any_value(mean_range) AS mean_range, any_value(make) AS top_make
FROM banded b LEFT JOIN profile p USING (band) LEFT JOIN makes m USING (band)
GROUP BY b.band
