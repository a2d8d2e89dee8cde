-- needs: finite_readings
SELECT source_name, site_id, variable_id, method_id, source_id, quality_control_level_id,
       date_trunc('hour', utc) AS hour_utc, count(*) AS readings,
       min(data_value) AS min_value, max(data_value) AS max_value, avg(data_value) AS mean_value
FROM finite_readings WHERE utc IS NOT NULL AND data_value <> -9999 GROUP BY ALL
