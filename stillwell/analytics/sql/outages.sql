-- needs: measured_points
WITH steps AS (
    SELECT series_id, lag(ts) OVER w AS gap_start, ts AS gap_end, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS step
    FROM measured_points WINDOW w AS (PARTITION BY series_id ORDER BY ts) QUALIFY step IS NOT NULL
), medians AS (
    SELECT series_id, list(step ORDER BY step)[(count(*) + 1) // 2] AS usual FROM steps GROUP BY series_id
)
SELECT series_id, gap_start, gap_end, step / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM steps JOIN medians USING (series_id) WHERE step > 3 * usual
