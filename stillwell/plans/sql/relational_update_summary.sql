-- needs: relational_series, relational_points, store_after_relational_sync
SELECT series_id, catalog_rows,
       (SELECT count(*) FROM stored_points WHERE series_id = c.series_id) AS points_before,
       (SELECT count(*) FROM relational_points WHERE series_id = c.series_id AND due) AS points_written,
       coalesce(points, 0) AS points_after, end_ts, end_value
FROM relational_series c
LEFT JOIN (
    SELECT series_id, count(*) AS points, max(ts) AS end_ts, arg_max(value, ts) AS end_value
    FROM store_after_relational_sync GROUP BY ALL
) USING (series_id)
