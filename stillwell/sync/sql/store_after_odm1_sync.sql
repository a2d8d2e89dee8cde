-- needs: relational_points
WITH loaded AS (SELECT series_id, ts, value, utc_offset FROM relational_points WHERE due AND model = 'odm1')
FROM loaded UNION ALL FROM stored_points ANTI JOIN loaded USING (series_id, ts)
