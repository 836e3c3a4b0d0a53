-- uses: warehouse
SELECT county, model FROM fact_location_type WHERE model = 'CYBERTRUCK' AND state = 'WA'
