-- The ODM1 databases without a network entry.
SELECT s.source_name, count(*) AS series
FROM odm1_series s ANTI JOIN odm_lookups ON kind = 'network' AND code = s.source_name
GROUP BY ALL
