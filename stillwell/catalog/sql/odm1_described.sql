-- Catalog rows of the ODM1 databases, each with the database that it came from.
WITH keyed AS (
    SELECT s.source_name, n.entry_id AS source_data_service_id, n.name AS network, s.site_code, s.site_name,
           p.latitude, p.longitude, p.state, p.county, p.site_type,
           v.variable_code, v.variable_name, l.name AS variable_level, s.method_description,
           u.name AS variable_units_name, u.detail AS variable_units_type, u.code AS variable_units_abbreviation,
           v.sample_medium, v.value_type, v.data_type, v.general_category, v.time_support,
           t.name AS time_support_units_name, t.detail AS time_support_units_type,
           t.code AS time_support_units_abbreviation,
           q.code AS quality_control_level_code, q.name AS quality_control_level_definition,
           q.detail AS quality_control_level_explanation,
           s.organization AS source_organization, s.source_description, s.begin_date_time, s.end_date_time,
           date_diff('hour', date_trunc('hour', s.begin_date_time_utc), date_trunc('hour', s.begin_date_time))::INT
               AS utc_offset,
           s.value_count AS number_observations, s.end_date_time AS date_last_updated, 1 AS is_active,
           'https://data.example/' || n.detail || '/REST/waterml_1_1.svc/datavalues?location=odm1:' || s.site_code
               || '&variable=odm1:' || s.variable_code || '/methodCode=' || s.method_id || '/sourceCode=' || s.source_id
               || '/qualityControlLevelCode=' || s.quality_control_level_id || '&startDate=&endDate=' AS source_url,
           NULL AS store_url, '00000000-0000-0000-0000-000000000000' AS result_uuid,
           translate(replace(url_encode('wof_' || s.site_code || '_' || v.variable_code || '_'
               || s.quality_control_level_id || '_' || s.source_id || '_' || s.method_id), '~', '%7E'), '%.-', '___')
               AS series_id,
           v.no_data_value, s.site_id, s.variable_id, s.method_id, s.source_id, s.quality_control_level_id
    FROM odm1_series s
    JOIN odm_variables v ON v.source_name = s.source_name AND v.variable_id = s.variable_id
    JOIN odm_sites p ON p.source_name = s.source_name AND p.site_id = s.site_id
    JOIN odm_lookups n ON n.kind = 'network' AND n.code = s.source_name
    JOIN odm_lookups u ON u.kind = 'unit' AND u.entry_id = s.variable_units_id
    JOIN odm_lookups t ON t.kind = 'unit' AND t.entry_id = s.time_units_id
    JOIN odm_lookups q ON q.kind = 'qc_level' AND q.entry_id = s.quality_control_level_id
    JOIN odm_lookups l ON l.kind = 'variable_level' AND l.code = v.variable_code
    WHERE s.value_count > 0
)
SELECT * REPLACE (
    'https://store.example/query?db=sensors&q=SELECT%20%2A%20FROM%20%22' || series_id || '%22' AS store_url
)
FROM keyed
