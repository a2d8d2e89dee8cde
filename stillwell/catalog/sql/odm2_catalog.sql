-- Catalog rows of the ODM2 database.
SELECT 1::BIGINT AS source_data_service_id, 'Community' AS network, p.site_code, p.site_name, p.latitude, p.longitude,
       NULL::VARCHAR AS state, NULL::VARCHAR AS county, p.site_type,
       v.variable_code, v.variable_name, 'Common' AS variable_level, m.detail AS method_description,
       u.name AS variable_units_name, u.detail AS variable_units_type, u.code AS variable_units_abbreviation,
       r.sampled_medium_cv AS sample_medium, 'Field Observation' AS value_type,
       r.aggregation_statistic_cv AS data_type, v.general_category, r.intended_time_spacing AS time_support,
       t.name AS time_support_units_name, t.detail AS time_support_units_type,
       t.code AS time_support_units_abbreviation,
       q.code AS quality_control_level_code, q.name AS quality_control_level_definition,
       q.detail AS quality_control_level_explanation,
       o.name AS source_organization, o.detail AS source_description,
       a.begin_date_time, a.end_date_time, a.begin_date_time_utc_offset AS utc_offset,
       r.value_count AS number_observations, latest.ts AS date_last_updated, 1 AS is_active,
       'https://portal.example/rest/1_1/GetValues?location=odm2:' || p.site_code || '&variable=odm2:' || v.variable_code
           || '&methodCode=' || a.method_id || '&sourceCode=' || o.entry_id || '&qualityControlLevelCode=' || q.code
           || '&startDate=&endDate=' AS source_url,
       'https://store.example/query?db=sensors&q=SELECT%20%2A%20FROM%20%22uuid_'
           || replace(lower(r.result_uuid), '-', '_') || '%22' AS store_url,
       lower(r.result_uuid) AS result_uuid, 'uuid_' || replace(lower(r.result_uuid), '-', '_') AS series_id,
       v.no_data_value
FROM odm2_results r
JOIN (SELECT result_id, max(value_date_time) AS ts FROM odm2_values GROUP BY ALL) latest USING (result_id)
JOIN odm_variables v ON v.source_name = 'odm2' AND v.variable_id = r.variable_id
JOIN odm_sites p ON p.source_name = 'odm2' AND p.site_id = r.sampling_feature_id
JOIN odm2_actions a ON a.action_id = r.action_id
JOIN odm2_action_by b ON b.action_id = r.action_id
JOIN odm_lookups q ON q.kind = 'processing_level' AND q.entry_id = r.processing_level_id
JOIN odm_lookups u ON u.kind = 'unit' AND u.entry_id = r.units_id
JOIN odm_lookups m ON m.kind = 'method' AND m.entry_id = a.method_id
JOIN odm_lookups f ON f.kind = 'affiliation' AND f.entry_id = b.affiliation_id
JOIN odm_lookups o ON o.kind = 'organization' AND o.entry_id = f.parent_id
LEFT JOIN odm_lookups t ON t.kind = 'unit' AND t.entry_id = r.intended_time_spacing_units_id
WHERE r.is_time_series AND r.value_count > 0
