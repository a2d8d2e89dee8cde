-- needs: measured_points
WITH boxed AS (
    SELECT series_id, date_trunc('month', ts)::DATE AS month_start, value,
           quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.5) OVER w AS median,
           quantile_cont(value, 0.75) OVER w AS q3
    FROM measured_points WINDOW w AS (PARTITION BY series_id, date_trunc('month', ts))
), judged AS (
    SELECT *, greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-9 AS outlier FROM boxed
)
SELECT series_id, month_start, count(*) AS points, q1, median, q3, min(value) FILTER (NOT outlier) AS whisker_low,
       max(value) FILTER (NOT outlier) AS whisker_high, count(*) FILTER (outlier) AS outliers
FROM judged GROUP BY ALL
