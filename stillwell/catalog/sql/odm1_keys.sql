-- needs: odm1_keyed_series
SELECT s.source_name, series_no,
       'wof_' || site_code || '_' || variable_code || '_' || q.code || '_' || source_id || '_' || method_id AS raw_id,
       series_id,
       'https://store.example/query?db=sensors&q=SELECT%20%2A%20FROM%20%22' || series_id || '%22' AS store_url
FROM odm1_keyed_series s LEFT JOIN odm_lookups q ON q.kind = 'qc_level' AND q.entry_id = quality_control_level_id
