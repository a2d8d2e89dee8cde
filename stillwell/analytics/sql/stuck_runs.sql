-- needs: measured_points
SELECT series_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS points, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts)
              - row_number() OVER (PARTITION BY series_id, value ORDER BY ts) AS others_before
    FROM measured_points
)
GROUP BY series_id, value, others_before HAVING count(*) >= 6
