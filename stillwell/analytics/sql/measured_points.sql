-- The stored points that are real measurements.
SELECT series_id, ts, value FROM stored_points WHERE isfinite(value) AND value NOT IN (-9999, -999999)
