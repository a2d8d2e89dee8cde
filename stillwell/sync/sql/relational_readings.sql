-- needs: odm1_described, odm2_catalog, coerced_uploads, store_marks
WITH entries AS (
    SELECT DISTINCT source_name, site_id, variable_id, method_id, source_id, quality_control_level_id, series_id
    FROM odm1_described WHERE series_id IS NOT NULL
), readings AS (
    SELECT 'odm1' AS model, series_id, local_date_time AS ts, data_value AS value, utc_offset, value_id, source_name,
           (local_date_time IS NOT NULL AND NOT isnan(data_value) AND NOT isnan(utc_offset)) IS TRUE AS clean
    FROM odm1_values
    JOIN entries USING (source_name, site_id, variable_id, method_id, source_id, quality_control_level_id)
    UNION ALL
    SELECT 'odm2', series_id, ts, value, utc_offset, value_id, 'odm2', reject_reason IS NULL
    FROM coerced_uploads
    JOIN odm2_results r USING (result_id)
    JOIN (SELECT DISTINCT series_id, result_uuid FROM odm2_catalog) c ON c.result_uuid = lower(r.result_uuid)
)
SELECT readings.*, mark, clean AND (mark IS NULL OR ts >= mark) AS due
FROM readings LEFT JOIN store_marks USING (series_id)
