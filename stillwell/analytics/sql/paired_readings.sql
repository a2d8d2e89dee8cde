-- needs: finite_readings
SELECT r.source_name, site_id, variable_id, local_date_time, utc_offset,
       arg_max(data_value, value_id) FILTER (code = 'L0') AS raw,
       arg_max(data_value, value_id) FILTER (code = 'L1') AS reviewed
FROM finite_readings r JOIN odm_lookups ON kind = 'qc_level' AND entry_id = quality_control_level_id
WHERE code IN ('L0', 'L1') GROUP BY ALL
