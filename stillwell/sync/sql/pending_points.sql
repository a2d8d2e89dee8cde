-- needs: relational_points
SELECT series_id, ts, value, utc_offset FROM relational_points WHERE due
