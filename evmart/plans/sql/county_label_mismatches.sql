-- uses: warehouse
SELECT p.county, p.state, p.row_count,
       (SELECT min(i.county) FROM income i
        WHERE i.county IS NOT NULL AND i.state IS NOT NULL
          AND lower(trim(nfc_normalize(i.county))) = lower(trim(nfc_normalize(p.county)))
          AND lower(trim(nfc_normalize(i.state))) = lower(trim(nfc_normalize(p.state)))) AS near_county
FROM (SELECT county, state, count(*) AS row_count FROM clean
      WHERE county IS NOT NULL AND state IS NOT NULL GROUP BY county, state) p
WHERE NOT EXISTS (SELECT 1 FROM income i WHERE i.county = p.county AND i.state = p.state)
