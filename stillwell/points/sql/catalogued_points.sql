-- needs: combined_catalog
FROM stored_points WHERE series_id IN (SELECT series_id FROM combined_catalog)
