WITH lines AS (
    SELECT DISTINCT source_file, source_line, substr(vin_1_10, 1, 8) AS pattern, make, model
    FROM registrations WHERE length(vin_1_10) >= 8
),
ranked AS (
    SELECT pattern, make, model, row_number() OVER (PARTITION BY pattern ORDER BY count(*) DESC, make, model) AS place
    FROM lines WHERE model IS NOT NULL GROUP BY pattern, make, model
)
SELECT l.source_file, l.source_line, l.make, l.model, r.make AS right_make, r.model AS right_model
FROM lines l JOIN ranked r ON l.pattern = r.pattern AND r.place = 1
WHERE l.make IS DISTINCT FROM r.make OR l.model IS DISTINCT FROM r.model
