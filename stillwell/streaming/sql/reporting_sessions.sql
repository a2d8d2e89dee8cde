-- Each logger site's readings, cut at gaps of more than three hours.
WITH timed AS (
    SELECT sampling_feature_id, result_id, value_date_time - to_hours(value_date_time_utc_offset) AS utc
    FROM odm2_values JOIN odm2_results USING (result_id)
    WHERE value_date_time IS NOT NULL AND value_date_time_utc_offset BETWEEN -24 AND 24
), cut AS (
    SELECT *, (utc > lag(utc) OVER (PARTITION BY sampling_feature_id ORDER BY utc) + INTERVAL 3 HOUR) IS TRUE AS opens
    FROM timed
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY sampling_feature_id ORDER BY utc) AS session_no FROM cut
)
SELECT sampling_feature_id, min(utc) AS start_utc, max(utc) AS end_utc, count(*) AS readings,
       count(DISTINCT result_id) AS results
FROM numbered GROUP BY sampling_feature_id, session_no
