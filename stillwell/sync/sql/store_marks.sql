-- Where each stored series ends and resumes.
SELECT series_id, max(ts) AS end_ts, date_trunc('second', max(ts)) AS mark FROM stored_points GROUP BY ALL
