-- uses: warehouse
SELECT DISTINCT a.make, a.model FROM fact_location_type a
WHERE a.state = 'WA' AND EXISTS (
    SELECT 1 FROM fact_location_type b
    WHERE b.state = 'OR' AND b.make IS NOT DISTINCT FROM a.make AND b.model IS NOT DISTINCT FROM a.model)
