-- uses: warehouse
SELECT * FROM vehicles
