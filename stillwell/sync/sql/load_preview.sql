-- needs: relational_series, relational_readings, store_marks
SELECT series_id, end_ts, count(clean) AS source_rows, count(*) FILTER (NOT clean) AS rows_dropped,
       count(*) FILTER (clean AND NOT due) AS rows_before_mark, count(*) FILTER (due) AS rows_loaded,
       count(DISTINCT ts) FILTER (due) AS points_written,
       count(DISTINCT ts) FILTER (due AND s.value IS NULL) AS points_new
FROM relational_series
LEFT JOIN store_marks USING (series_id)
LEFT JOIN relational_readings USING (series_id)
LEFT JOIN stored_points s USING (series_id, ts)
GROUP BY ALL
