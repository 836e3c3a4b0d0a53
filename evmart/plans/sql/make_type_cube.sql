-- uses: warehouse
SELECT make, ev_type, 0 AS grouping, count(*) AS vehicle_count FROM fact_type GROUP BY make, ev_type
UNION ALL SELECT make, NULL, 1, count(*) FROM fact_type GROUP BY make
UNION ALL SELECT NULL, ev_type, 2, count(*) FROM fact_type GROUP BY ev_type
UNION ALL SELECT NULL, NULL, 3, count(*) FROM fact_type
