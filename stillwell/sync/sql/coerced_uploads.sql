-- The ODM2 rows as typed readings.
WITH typed AS (
    SELECT value_id, result_id, value_date_time AS ts, value_date_time_utc_offset::DOUBLE AS utc_offset,
           try_cast(regexp_extract(data_value, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1)
                    AS DOUBLE) AS parsed
    FROM odm2_values
)
SELECT value_id, result_id, ts, CASE WHEN isfinite(parsed) THEN parsed END AS value, utc_offset,
       CASE WHEN ts IS NULL THEN 'time'
            WHEN isfinite(parsed) IS NOT TRUE THEN 'value'
            WHEN utc_offset IS NULL THEN 'offset' END AS reject_reason
FROM typed
