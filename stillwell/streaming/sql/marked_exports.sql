-- needs: relational_readings
SELECT value_id, series_id, export_no, ts, value, utc_offset,
       date_trunc('second', max(ts) OVER (
           PARTITION BY series_id ORDER BY export_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )) AS mark
FROM relational_readings JOIN odm2_values USING (value_id)
WHERE model = 'odm2' AND clean
