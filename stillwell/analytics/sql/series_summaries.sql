-- needs: measured_points
SELECT series_id, count(*) AS points, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90
FROM measured_points GROUP BY ALL
