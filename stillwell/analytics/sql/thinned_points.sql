-- needs: measured_points
WITH bucketed AS (
    SELECT *, (50 * (epoch_us(ts) - epoch_us(min(ts) OVER w))::HUGEINT
               // (epoch_us(max(ts) OVER w) - epoch_us(min(ts) OVER w) + 1))::INT AS bucket
    FROM measured_points WINDOW w AS (PARTITION BY series_id)
)
FROM bucketed
QUALIFY row_number() OVER (PARTITION BY series_id, bucket ORDER BY ts) = 1
     OR row_number() OVER (PARTITION BY series_id, bucket ORDER BY ts DESC) = 1
     OR row_number() OVER (PARTITION BY series_id, bucket ORDER BY value, ts) = 1
     OR row_number() OVER (PARTITION BY series_id, bucket ORDER BY value DESC, ts) = 1
