-- needs: coerced_uploads
SELECT series_id, ts, value, utc_offset
FROM (
    FROM stored_points
    UNION ALL BY NAME
    SELECT 'uuid_' || replace(lower(result_uuid), '-', '_') AS series_id, ts, value, utc_offset, value_id
    FROM coerced_uploads JOIN odm2_results USING (result_id) WHERE reject_reason IS NULL
)
QUALIFY row_number() OVER (PARTITION BY series_id, ts, utc_offset ORDER BY value_id DESC NULLS LAST) = 1
