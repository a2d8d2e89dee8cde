-- needs: odm1_keys
WITH moves AS (
    SELECT raw_id, min(series_id) AS new_id FROM odm1_keys
    WHERE raw_id NOT IN (SELECT series_id FROM odm1_keys WHERE series_id IS NOT NULL)
    GROUP BY raw_id HAVING count(DISTINCT series_id) = 1
)
SELECT coalesce(new_id, p.series_id) AS series_id, ts, value, utc_offset
FROM stored_points p LEFT JOIN moves ON raw_id = p.series_id
QUALIFY row_number() OVER (PARTITION BY coalesce(new_id, p.series_id), ts ORDER BY raw_id NULLS FIRST) = 1
