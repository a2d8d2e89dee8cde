-- needs: odm1_keyed_series
SELECT DISTINCT request, p.*
FROM (VALUES
    ('between', 'Stage.m', TIMESTAMP '2023-11-05', TIMESTAMP '2024-03-10'),
    ('after', 'WTemp', TIMESTAMP '2024-03-10', NULL),
    ('before', 'Flow_cms', NULL, TIMESTAMP '2024-03-10'),
    ('all', 'AirT_avg', NULL, NULL)
) requests (request, variable_code, low, high)
JOIN odm1_keyed_series s USING (variable_code)
JOIN stored_points p ON p.series_id = s.series_id
WHERE (low IS NULL OR ts > low) AND (high IS NULL OR ts < high)
