-- needs: relational_readings
WITH future AS (
    FROM stored_points WHERE ts > TIMESTAMP '2024-04-01'
), remaining AS (
    FROM stored_points WHERE ts <= TIMESTAMP '2024-04-01'
), loaded AS (
    SELECT series_id, ts, value, utc_offset
    FROM relational_readings SEMI JOIN future USING (series_id)
    LEFT JOIN (SELECT series_id, date_trunc('second', max(ts)) AS since FROM remaining GROUP BY ALL) USING (series_id)
    WHERE clean AND ts <= TIMESTAMP '2024-04-01' AND (since IS NULL OR ts >= since)
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY value_id DESC, source_name DESC) = 1
)
SELECT *, 'quarantined' AS state FROM future
UNION ALL SELECT *, 'kept' FROM remaining ANTI JOIN loaded USING (series_id, ts)
UNION ALL
SELECT l.*, CASE WHEN r.value IS NULL THEN 'recovered'
                 WHEN r.value <> l.value OR r.utc_offset IS DISTINCT FROM l.utc_offset THEN 'updated' ELSE 'kept' END
FROM loaded l LEFT JOIN remaining r ON r.series_id = l.series_id AND r.ts = l.ts
