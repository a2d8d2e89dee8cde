-- needs: odm1_catalog, odm2_catalog, feed_catalog
FROM odm1_catalog UNION ALL BY NAME FROM odm2_catalog UNION ALL BY NAME FROM feed_catalog
