-- Recorded counts and periods of the ODM1 series beside those of their readings.
WITH recorded AS (
    SELECT * FROM odm1_series
    WHERE site_id IS NOT NULL AND variable_id IS NOT NULL AND method_id IS NOT NULL AND source_id IS NOT NULL
      AND quality_control_level_id IS NOT NULL
    QUALIFY series_no = max(series_no) OVER (
        PARTITION BY source_name, site_id, variable_id, method_id, source_id, quality_control_level_id
    )
), actual AS (
    SELECT source_name, site_id, variable_id, method_id, source_id, quality_control_level_id,
           count(DISTINCT value_id) AS n, min(local_date_time) AS actual_begin, max(local_date_time) AS actual_end
    FROM odm1_values GROUP BY ALL
)
SELECT source_name, site_id, variable_id, method_id, source_id, quality_control_level_id,
       value_count AS recorded_count, begin_date_time AS recorded_begin, end_date_time AS recorded_end,
       coalesce(n, 0) AS actual_count, actual_begin, actual_end,
       CASE WHEN series_no IS NULL THEN 'unlisted'
            WHEN n IS NULL THEN 'no_values'
            WHEN value_count = n AND begin_date_time IS NOT DISTINCT FROM actual_begin
                 AND end_date_time IS NOT DISTINCT FROM actual_end THEN 'ok'
            ELSE 'stale' END AS finding
FROM recorded
FULL JOIN actual USING (source_name, site_id, variable_id, method_id, source_id, quality_control_level_id)
