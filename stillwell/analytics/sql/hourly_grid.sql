-- needs: measured_points
WITH spans AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(value) OVER w AS next_value
    FROM measured_points WINDOW w AS (PARTITION BY series_id ORDER BY ts)
), crossed AS (
    SELECT *, unnest(range(date_trunc('hour', ts) + INTERVAL 1 HOUR, next_ts, INTERVAL 1 HOUR)) AS hour_ts
    FROM spans WHERE next_ts <= ts + INTERVAL 6 HOUR
)
SELECT series_id, ts AS hour_ts, value, false AS interpolated FROM measured_points WHERE ts = date_trunc('hour', ts)
UNION ALL
SELECT series_id, hour_ts,
       value + (next_value - value) * (epoch_us(hour_ts) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts)), true
FROM crossed
