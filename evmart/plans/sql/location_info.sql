-- uses: warehouse
SELECT * FROM location_info
