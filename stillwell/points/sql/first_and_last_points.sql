-- The ends and the length of each stored series.
SELECT series_id, min(ts) AS start_ts, arg_min(value, ts) AS start_value, max(ts) AS end_ts,
       arg_max(value, ts) AS end_value, count(*) AS points
FROM stored_points GROUP BY ALL
