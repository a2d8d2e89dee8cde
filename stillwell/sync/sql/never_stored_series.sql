-- needs: relational_readings
SELECT series_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM relational_readings LEFT JOIN stored_points s USING (series_id, ts)
WHERE clean GROUP BY series_id HAVING count(s.value) = 0
