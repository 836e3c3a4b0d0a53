-- uses: warehouse
SELECT * FROM enriched
