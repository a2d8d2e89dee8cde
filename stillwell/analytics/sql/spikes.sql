-- needs: measured_points
WITH framed AS (
    SELECT *, list(value) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS seven
    FROM measured_points
), centered AS (
    SELECT *, list_sort(seven)[4] AS local_median FROM framed WHERE len(seven) = 7
), scaled AS (
    SELECT * EXCLUDE (seven), list_sort([abs(v - local_median) FOR v IN seven])[4] AS local_mad FROM centered
)
FROM scaled WHERE local_mad > 0 AND abs(value - local_median) > 6 * local_mad + 1e-9
