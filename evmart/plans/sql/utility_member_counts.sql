-- uses: warehouse
SELECT piece AS utility, count(*) AS vehicle_count FROM (
    SELECT DISTINCT v.rowid_, p.piece FROM (
        SELECT row_number() OVER () AS rowid_, u.utility_company_name AS name
        FROM vehicles v JOIN utility_companies u ON v.utility_company_id = u.utility_company_id
        WHERE u.utility_company_name IS NOT NULL
    ) v, unnest(string_split(v.name, '|')) AS p(piece)
    WHERE p.piece <> ''
) GROUP BY piece
