-- needs: finite_readings
SELECT source_name, site_id, variable_id, method_id, source_id, quality_control_level_id, local_date_time,
       count(*) AS readings,
       CASE WHEN count(DISTINCT utc_offset) > 1 THEN 'clock_change'
            WHEN count(DISTINCT data_value) > 1 THEN 'correction'
            ELSE 'resend' END AS cause,
       arg_min(data_value, value_id) AS first_value, arg_max(data_value, value_id) AS kept_value
FROM finite_readings GROUP BY ALL HAVING count(*) > 1
