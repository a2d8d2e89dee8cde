-- The first requirement that each uncatalogued series fails.
WITH judged AS (
    SELECT 'odm1' AS data_model, source_name, series_no AS record_no, CASE
        WHEN (value_count > 0) IS NOT TRUE THEN 'count'
        WHEN NOT EXISTS (FROM odm_lookups WHERE kind = 'network' AND code = s.source_name) THEN 'network'
        WHEN NOT EXISTS (FROM odm_variables WHERE source_name = s.source_name AND variable_id = s.variable_id)
            THEN 'variable'
        WHEN NOT EXISTS (FROM odm_sites WHERE source_name = s.source_name AND site_id = s.site_id) THEN 'site'
        WHEN NOT EXISTS (FROM odm_lookups WHERE kind = 'unit' AND entry_id = variable_units_id) THEN 'unit'
        WHEN NOT EXISTS (FROM odm_lookups WHERE kind = 'unit' AND entry_id = time_units_id) THEN 'time_unit'
        WHEN NOT EXISTS (FROM odm_lookups WHERE kind = 'qc_level' AND entry_id = quality_control_level_id) THEN 'level'
        WHEN NOT EXISTS (
            FROM odm_variables v JOIN odm_lookups ON kind = 'variable_level' AND code = v.variable_code
            WHERE v.source_name = s.source_name AND v.variable_id = s.variable_id
        ) THEN 'variable_level'
    END AS reason
    FROM odm1_series s
    UNION ALL
    SELECT 'odm2', 'odm2', result_id, CASE
        WHEN (value_count > 0) IS NOT TRUE THEN 'count'
        WHEN NOT is_time_series THEN 'not_time_series'
        WHEN NOT EXISTS (FROM odm_variables WHERE source_name = 'odm2' AND variable_id = r.variable_id) THEN 'variable'
        WHEN NOT EXISTS (FROM odm_sites WHERE source_name = 'odm2' AND site_id = sampling_feature_id) THEN 'site'
        WHEN NOT EXISTS (FROM odm_lookups WHERE kind = 'unit' AND entry_id = units_id) THEN 'unit'
        WHEN NOT EXISTS (FROM odm_lookups WHERE kind = 'processing_level' AND entry_id = processing_level_id)
            THEN 'level'
        WHEN NOT EXISTS (FROM odm2_actions WHERE action_id = r.action_id) THEN 'action'
        WHEN NOT EXISTS (
            FROM odm2_actions JOIN odm_lookups ON kind = 'method' AND entry_id = method_id WHERE action_id = r.action_id
        ) THEN 'method'
        WHEN NOT EXISTS (
            FROM odm2_action_by
            JOIN odm_lookups f ON f.kind = 'affiliation' AND f.entry_id = affiliation_id
            JOIN odm_lookups o ON o.kind = 'organization' AND o.entry_id = f.parent_id
            WHERE action_id = r.action_id
        ) THEN 'organization'
        WHEN NOT EXISTS (FROM odm2_values WHERE result_id = r.result_id) THEN 'no_values'
    END
    FROM odm2_results r
)
FROM judged WHERE reason IS NOT NULL
