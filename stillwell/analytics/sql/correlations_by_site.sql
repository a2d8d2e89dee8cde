-- needs: measured_points, odm1_keyed_series
WITH pairs AS (
    SELECT DISTINCT a.series_id AS series_a, b.series_id AS series_b
    FROM odm1_keyed_series a JOIN odm1_keyed_series b USING (source_name, site_id) WHERE a.series_id < b.series_id
)
SELECT series_a, series_b, count(*) AS matches,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
           AS correlation
FROM pairs
JOIN measured_points a ON a.series_id = series_a
JOIN measured_points b ON b.series_id = series_b AND b.ts = a.ts
GROUP BY series_a, series_b HAVING count(*) >= 30
