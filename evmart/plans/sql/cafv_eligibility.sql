-- uses: warehouse
SELECT * FROM cafv_eligibility
