-- Every site against every gauge within a quarter degree of latitude, which is more than 25 km.
WITH distances AS (
    SELECT s.source_name, s.site_id, trim(g.site_code, ' ') AS gauge_code,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(g.latitude - s.latitude) / 2) ^ 2
               + cos(radians(s.latitude)) * cos(radians(g.latitude)) * sin(radians(g.longitude - s.longitude) / 2) ^ 2
           ))) AS distance_m
    FROM (FROM odm_sites WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) s
    JOIN (FROM feed_series WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) g
      ON g.latitude BETWEEN s.latitude - 0.25 AND s.latitude + 0.25
    WHERE g.is_active = 1 AND g.site_code IS NOT NULL
), closest AS (
    FROM distances WHERE distance_m <= 25000
    QUALIFY row_number() OVER (PARTITION BY source_name, site_id ORDER BY round(distance_m, 6), gauge_code) = 1
)
SELECT source_name, site_id, gauge_code, distance_m FROM odm_sites LEFT JOIN closest USING (source_name, site_id)
