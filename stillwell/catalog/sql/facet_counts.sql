-- needs: combined_catalog
WITH choices AS (
    SELECT series_id, is_active, [coalesce(trim(network, ' '), ''), coalesce(trim(site_code, ' '), '')] AS site,
           unnest(['network', 'site_type', 'variable_name', 'general_category', 'variable_level',
                   'quality_control_level_code', 'source_organization']) AS facet,
           unnest([network, site_type, variable_name, general_category, variable_level,
                   quality_control_level_code, source_organization]) AS choice
    FROM combined_catalog WHERE series_id IS NOT NULL
)
SELECT facet, coalesce(trim(choice, ' '), '') AS facet_value, count(DISTINCT series_id) AS series,
       count(DISTINCT series_id) FILTER (is_active = 1) AS active_series, count(DISTINCT site) AS sites
FROM choices GROUP BY ALL
