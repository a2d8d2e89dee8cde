-- needs: combined_catalog
WITH listed AS (
    SELECT network, trim(site_code, ' ') AS site_code, trim(site_name, ' ') AS site_name, variable_name, series_id
    FROM combined_catalog WHERE network IS NOT NULL AND site_code IS NOT NULL
), described AS (
    SELECT network, site_code, min(site_name) AS site_name,
           coalesce(string_agg(DISTINCT variable_name, '|' ORDER BY variable_name), '') AS variables,
           count(DISTINCT series_id) AS series
    FROM listed GROUP BY ALL
), held AS (
    SELECT network, site_code, count(ts) AS points, min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT DISTINCT network, site_code, series_id FROM listed) LEFT JOIN stored_points USING (series_id)
    GROUP BY ALL
)
FROM described JOIN held USING (network, site_code)
