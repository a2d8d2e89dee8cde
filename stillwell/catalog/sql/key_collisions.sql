-- needs: odm1_keyed_series
SELECT source_name, series_no, series_id,
       count(DISTINCT (source_name, site_id, variable_id, method_id, source_id, quality_control_level_id))
           OVER same_key AS series_sharing,
       CASE WHEN count(DISTINCT key_text) OVER same_key = 1 THEN 'same_text' ELSE 'encoding' END AS cause
FROM odm1_keyed_series
WHERE series_id IS NOT NULL
WINDOW same_key AS (PARTITION BY series_id)
QUALIFY series_sharing > 1
