-- needs: marked_exports, store_after_exports
WITH late AS (
    FROM marked_exports WHERE ts < mark
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY export_no DESC, value_id DESC) = 1
)
SELECT series_id, ts, CASE WHEN s.value IS NULL THEN 'insert' ELSE 'update' END AS change, late.value, late.utc_offset,
       s.value AS old_value, s.utc_offset AS old_utc_offset
FROM late LEFT JOIN store_after_exports s USING (series_id, ts)
WHERE late.value IS DISTINCT FROM s.value OR late.utc_offset IS DISTINCT FROM s.utc_offset
