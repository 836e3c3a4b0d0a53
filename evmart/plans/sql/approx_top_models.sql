SELECT make, model, count(*) AS estimated_count
FROM registrations
GROUP BY make, model
HAVING count(*) >= 0.01 * (SELECT count(*) FROM registrations)
