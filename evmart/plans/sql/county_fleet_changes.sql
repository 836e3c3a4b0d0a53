WITH before AS (
    SELECT * FROM previous_registrations
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY source_file DESC, source_line DESC) = 1
),
after AS (
    SELECT * FROM registrations
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY source_file DESC, source_line DESC) = 1
),
events AS (
    SELECT b.state, b.county, 1 AS before, 0 AS added, 0 AS moved_in,
           CAST(a.dol_vehicle_id IS NOT NULL AND (a.state IS DISTINCT FROM b.state OR a.county IS DISTINCT FROM b.county) AS INT) AS moved_out,
           CAST(a.dol_vehicle_id IS NULL AS INT) AS gone, 0 AS after
    FROM before b LEFT JOIN after a USING (dol_vehicle_id)
    UNION ALL
    SELECT a.state, a.county, 0, CAST(b.dol_vehicle_id IS NULL AS INT),
           CAST(b.dol_vehicle_id IS NOT NULL AND (a.state IS DISTINCT FROM b.state OR a.county IS DISTINCT FROM b.county) AS INT),
           0, 0, 1
    FROM after a LEFT JOIN before b USING (dol_vehicle_id)
)
SELECT state, county, sum(before) AS vehicles_before, sum(added) AS added, sum(moved_in) AS moved_in,
       sum(moved_out) AS moved_out, sum(gone) AS gone, sum(after) AS vehicles_after
FROM events GROUP BY state, county
