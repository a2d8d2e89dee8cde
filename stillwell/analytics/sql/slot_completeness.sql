-- needs: coerced_uploads
WITH spacings AS (
    SELECT result_id, round(intended_time_spacing
        * CASE name WHEN 'second' THEN 1 WHEN 'minute' THEN 60 WHEN 'hour' THEN 3600 WHEN 'day' THEN 86400 END) AS gap
    FROM odm2_results JOIN odm_lookups ON kind = 'unit' AND entry_id = intended_time_spacing_units_id
), slots AS (
    SELECT result_id, gap::BIGINT AS spacing_seconds, floor(epoch(date_trunc('second', ts)) / gap)::BIGINT AS slot
    FROM coerced_uploads JOIN spacings USING (result_id) WHERE reject_reason IS NULL AND gap BETWEEN 1 AND 1e9
)
SELECT result_id, spacing_seconds, max(slot) - min(slot) + 1 AS expected_slots, count(DISTINCT slot) AS filled_slots,
       filled_slots / expected_slots AS completeness
FROM slots GROUP BY result_id, spacing_seconds
