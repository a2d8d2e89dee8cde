-- needs: combined_catalog, first_and_last_points
SELECT series_id, end_ts,
       CASE WHEN end_ts IS NULL THEN 'never'
            WHEN end_ts > TIMESTAMP '2024-04-01' THEN 'future'
            WHEN end_ts >= TIMESTAMP '2024-03-25' THEN 'fresh'
            ELSE 'stale' END AS freshness,
       source_updated, source_updated IS NOT NULL AND (end_ts IS NULL OR end_ts < source_updated) AS behind
FROM (
    SELECT series_id, max(date_last_updated) AS source_updated
    FROM combined_catalog WHERE is_active = 1 AND series_id IS NOT NULL GROUP BY ALL
) LEFT JOIN first_and_last_points USING (series_id)
