-- needs: measured_points
SELECT series_id, ts::DATE AS local_date, count(*) AS points, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, arg_max(value, ts) AS last_value
FROM measured_points GROUP BY ALL
