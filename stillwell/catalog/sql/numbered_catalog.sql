-- needs: combined_catalog
WITH sorted AS (
    SELECT source_data_service_id AS k1, site_code AS k2, variable_code AS k3, series_id AS k4,
           source_organization AS k5, *
    FROM combined_catalog
    ORDER BY ALL NULLS FIRST
)
SELECT row_number() OVER () AS catalog_id, * EXCLUDE (k1, k2, k3, k4, k5) FROM sorted
