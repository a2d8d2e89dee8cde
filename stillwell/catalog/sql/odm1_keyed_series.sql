-- The listed ODM1 series with their key before and after encoding.
SELECT *, translate(replace(url_encode(key_text), '~', '%7E'), '%.-', '___') AS series_id
FROM (
    SELECT *, 'wof_' || site_code || '_' || variable_code || '_' || quality_control_level_id || '_' || source_id
              || '_' || method_id AS key_text
    FROM odm1_series
)
