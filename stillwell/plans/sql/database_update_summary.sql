-- needs: relational_series, relational_readings, odm1_catalog, store_marks
WITH entries AS (
    SELECT DISTINCT n.code AS source_name, site_id, variable_id, method_id, source_id, quality_control_level_id,
                    series_id
    FROM odm1_catalog JOIN odm_lookups n ON n.kind = 'network' AND n.name = network
), readings AS (
    SELECT series_id, local_date_time AS ts, data_value AS value, value_id, source_name,
           (local_date_time IS NOT NULL AND NOT isnan(data_value) AND NOT isnan(utc_offset)) IS TRUE AS clean
    FROM odm1_values
    JOIN entries USING (source_name, site_id, variable_id, method_id, source_id, quality_control_level_id)
    UNION ALL SELECT series_id, ts, value, value_id, source_name, clean FROM relational_readings WHERE model = 'odm2'
), sent AS (
    FROM readings LEFT JOIN store_marks USING (series_id) WHERE mark IS NULL OR ts >= mark
), loaded AS (
    SELECT series_id, ts, value FROM sent WHERE clean
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY value_id DESC, source_name DESC) = 1
), counts AS (
    SELECT series_id, count(*) AS due, count(*) FILTER (NOT clean) AS dropped,
           count(DISTINCT ts) FILTER (clean) AS written
    FROM sent GROUP BY ALL
), ends AS (
    SELECT series_id, count(*) AS points, max(ts) AS end_ts, arg_max(value, ts) AS end_value
    FROM (FROM loaded UNION ALL SELECT series_id, ts, value FROM stored_points ANTI JOIN loaded USING (series_id, ts))
    GROUP BY ALL
)
SELECT series_id, coalesce(due, 0) AS rows_due, coalesce(dropped, 0) AS rows_dropped,
       coalesce(written, 0) AS points_written, coalesce(points, 0) AS points_after, end_ts, end_value
FROM relational_series LEFT JOIN counts USING (series_id) LEFT JOIN ends USING (series_id)
