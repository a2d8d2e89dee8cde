-- needs: odm1_catalog, odm2_catalog
SELECT series_id, count(*) AS catalog_rows
FROM (SELECT series_id FROM odm1_catalog UNION ALL SELECT series_id FROM odm2_catalog)
WHERE series_id IS NOT NULL GROUP BY ALL
