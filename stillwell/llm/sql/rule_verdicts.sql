-- needs: rule_counts
WITH counted AS (
    SELECT rule_counts.*, source AS host FROM rule_counts JOIN documents USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS size, count(*) FILTER (base_failed) AS failures
    FROM counted WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT avg(failures / size) AS mean, var_pop(failures / size) AS variance, avg(1 / size) AS noise FROM hosts
), prior AS (
    SELECT mean, (variance / (mean * (1 - mean)) - noise) / (1 - noise) AS spread,
           if(variance = 0 OR noise = 1, 1000, greatest(1 / greatest(spread, 1 / 1001) - 1, 0)) AS weight
    FROM moments
), rates AS (
    SELECT host, (failures + mean * weight) / (size + weight) AS host_failure_rate FROM hosts, prior
)
SELECT counted.* EXCLUDE (host), NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, host,
       host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM counted LEFT JOIN rates USING (host)
