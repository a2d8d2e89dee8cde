-- needs: relational_points
SELECT series_id, ts, CASE WHEN s.value IS NULL THEN 'insert' ELSE 'update' END AS change, p.value, p.utc_offset,
       s.value AS old_value, s.utc_offset AS old_utc_offset
FROM relational_points p LEFT JOIN stored_points s USING (series_id, ts)
WHERE model = 'odm1' AND (mark IS NULL OR ts >= mark - INTERVAL 168 HOUR)
  AND (p.value IS DISTINCT FROM s.value OR p.utc_offset IS DISTINCT FROM s.utc_offset)
