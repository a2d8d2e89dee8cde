-- needs: odm1_catalog, odm2_catalog, feed_catalog
WITH timed AS (
    SELECT series_id, ts, value, ts - to_minutes(round(utc_offset * 60)::BIGINT) AS utc FROM stored_points
    WHERE isfinite(value) AND value NOT IN (-9999, -999999) AND utc_offset BETWEEN -24 AND 24
), distances AS (
    SELECT s.series_id, g.series_id AS gauge_series_id,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(g.latitude - s.latitude) / 2) ^ 2
               + cos(radians(s.latitude)) * cos(radians(g.latitude)) * sin(radians(g.longitude - s.longitude) / 2) ^ 2
           ))) AS distance_m
    FROM (
        FROM (FROM odm1_catalog UNION ALL BY NAME FROM odm2_catalog) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    ) s
    JOIN (FROM feed_catalog WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) g
    USING (variable_name, variable_units_abbreviation)
    WHERE g.is_active = 1 AND g.series_id IN (SELECT series_id FROM timed)
), matches AS (
    FROM distances WHERE distance_m <= 25000
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY round(distance_m, 6), gauge_series_id) = 1
)
SELECT s.series_id, s.ts, s.value, gauge_series_id, g.ts AS gauge_ts, g.value AS gauge_value
FROM timed s JOIN matches USING (series_id)
LEFT JOIN timed g ON g.series_id = gauge_series_id AND g.utc BETWEEN s.utc - INTERVAL 60 MINUTE AND s.utc
QUALIFY row_number() OVER (PARTITION BY s.series_id, s.ts ORDER BY g.utc DESC, g.ts DESC) = 1
