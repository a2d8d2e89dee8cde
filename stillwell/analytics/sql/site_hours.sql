-- needs: finite_readings
WITH best AS (
    FROM finite_readings JOIN odm_variables USING (source_name, variable_id)
    WHERE utc IS NOT NULL
      AND variable_name IN ('Stage', 'Discharge', 'Water temperature', 'Conductance', 'Air temperature')
    QUALIFY row_number() OVER (
        PARTITION BY source_name, site_id, variable_name, utc ORDER BY quality_control_level_id DESC, value_id DESC
    ) = 1
)
SELECT source_name, site_id, date_trunc('hour', utc) AS hour_utc,
       avg(data_value) FILTER (variable_name = 'Stage') AS stage,
       avg(data_value) FILTER (variable_name = 'Discharge') AS discharge,
       avg(data_value) FILTER (variable_name = 'Water temperature') AS water_temperature,
       avg(data_value) FILTER (variable_name = 'Conductance') AS conductance,
       avg(data_value) FILTER (variable_name = 'Air temperature') AS air_temperature
FROM best WHERE data_value IS DISTINCT FROM no_data_value GROUP BY ALL
