-- needs: paired_readings
WITH judged AS (
    SELECT *, CASE WHEN reviewed IS NULL THEN 'unreviewed'
                   WHEN raw IS NULL THEN NULL
                   WHEN raw = reviewed THEN 'unchanged'
                   WHEN reviewed = -9999 THEN 'rejected'
                   ELSE 'corrected' END AS outcome
    FROM paired_readings
)
SELECT source_name, site_id, variable_id,
       count(*) FILTER (outcome = 'unreviewed') AS unreviewed, count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'corrected') AS corrected,
       max(abs(raw - reviewed)) FILTER (outcome = 'corrected') AS max_correction
FROM judged GROUP BY ALL HAVING count(raw) > 0 AND count(reviewed) > 0
