-- uses: warehouse
SELECT model_year,
       count(*) FILTER (WHERE cafv_id = 'cafv1') AS cafv1,
       count(*) FILTER (WHERE cafv_id = 'cafv2') AS cafv2,
       count(*) FILTER (WHERE cafv_id = 'cafv3') AS cafv3,
       count(*) FILTER (WHERE cafv_id IS NULL OR cafv_id NOT IN ('cafv1', 'cafv2', 'cafv3')) AS other_count
FROM fact_type GROUP BY model_year
