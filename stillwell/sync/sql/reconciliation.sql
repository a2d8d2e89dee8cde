-- needs: relational_series, relational_points
WITH times AS (
    SELECT series_id, CASE
        WHEN p.value IS NULL THEN 'store_only'
        WHEN s.value IS NULL AND due THEN 'pending'
        WHEN s.value IS NULL THEN 'missed'
        WHEN p.value = s.value AND p.utc_offset = s.utc_offset THEN 'matching'
        ELSE 'differing'
    END AS outcome
    FROM relational_points p FULL JOIN stored_points s USING (series_id, ts)
)
SELECT series_id, count(*) FILTER (outcome = 'matching') AS matching,
       count(*) FILTER (outcome = 'differing') AS differing, count(*) FILTER (outcome = 'missed') AS missed,
       count(*) FILTER (outcome = 'pending') AS pending, count(*) FILTER (outcome = 'store_only') AS store_only
FROM relational_series LEFT JOIN times USING (series_id) GROUP BY ALL
