-- The newest clean reading of each ODM1 series.
SELECT source_name, site_id, variable_id, method_id, source_id, quality_control_level_id,
       local_date_time AS end_ts, data_value AS end_value, utc_offset AS end_utc_offset
FROM odm1_values
WHERE local_date_time IS NOT NULL AND NOT isnan(data_value) AND NOT isnan(utc_offset)
QUALIFY row_number() OVER (
    PARTITION BY source_name, site_id, variable_id, method_id, source_id, quality_control_level_id
    ORDER BY local_date_time DESC, value_id DESC
) = 1
