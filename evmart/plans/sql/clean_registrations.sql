-- uses: warehouse
SELECT * FROM clean
