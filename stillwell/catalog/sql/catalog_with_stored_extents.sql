-- needs: feed_catalog, first_and_last_points
SELECT c.* REPLACE (
    coalesce(start_ts, begin_date_time) AS begin_date_time,
    coalesce(end_ts, end_date_time) AS end_date_time,
    coalesce(end_ts, date_last_updated) AS date_last_updated,
    coalesce(points, number_observations) AS number_observations
)
FROM feed_catalog c LEFT JOIN first_and_last_points p ON p.series_id = c.series_id
