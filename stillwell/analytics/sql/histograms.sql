-- needs: measured_points
WITH ranges AS (
    SELECT series_id, min(value) AS low, max(value) AS high FROM measured_points GROUP BY ALL
), binned AS (
    SELECT series_id, value,
           CASE WHEN low = high THEN 0 ELSE least(floor(20 * (value - low) / (high - low) + 1e-9), 19) END::INT AS bin
    FROM measured_points JOIN ranges USING (series_id)
)
SELECT series_id, bin, low + bin * (high - low) / 20 AS bin_start, count(value) AS points
FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges) LEFT JOIN binned USING (series_id, bin)
GROUP BY series_id, bin, low, high
