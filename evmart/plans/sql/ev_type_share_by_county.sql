-- uses: warehouse
SELECT state, county,
       count(*) FILTER (WHERE contains(ev_type, '(BEV)')) AS bev_count,
       count(*) FILTER (WHERE contains(ev_type, '(PHEV)')) AS phev_count,
       count(*) FILTER (WHERE ev_type IS NULL OR (NOT contains(ev_type, '(BEV)') AND NOT contains(ev_type, '(PHEV)'))) AS other_count,
       CAST(count(*) FILTER (WHERE contains(ev_type, '(BEV)')) AS DOUBLE) / count(*) AS bev_share
FROM fact_location_type GROUP BY state, county
