-- uses: warehouse
SELECT legislative_district, count(*) AS vehicle_count,
       count(*) FILTER (WHERE contains(ev_type, '(BEV)')) AS bev_count
FROM fact_location_type GROUP BY legislative_district
