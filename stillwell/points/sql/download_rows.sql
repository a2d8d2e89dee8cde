-- needs: odm1_catalog
FROM (
    SELECT DISTINCT network, series_id, site_name, variable_name, variable_units_abbreviation
    FROM odm1_catalog WHERE network <> ''
) JOIN stored_points USING (series_id)
