-- uses: warehouse
SELECT l.postal_code, l.latitude, l.longitude,
       (SELECT count(*) FROM fact_type f WHERE f.postal_code = l.postal_code) AS vehicle_count,
       (SELECT count(*) FROM fact_type f WHERE f.postal_code = l.postal_code AND contains(f.ev_type, '(BEV)')) AS bev_count
FROM location_info l
