-- needs: odm1_described
SELECT * EXCLUDE (source_name) FROM odm1_described
