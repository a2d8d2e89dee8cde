-- needs: finite_readings
WITH best AS (
    FROM finite_readings JOIN odm_variables USING (source_name, variable_id)
    QUALIFY row_number() OVER (
        PARTITION BY source_name, site_id, variable_name, local_date_time, utc_offset
        ORDER BY quality_control_level_id DESC, value_id DESC
    ) = 1
), pairs AS (
    SELECT source_name, site_id, ln(h.data_value) AS x, ln(q.data_value) AS y
    FROM best h JOIN best q USING (source_name, site_id, local_date_time, utc_offset)
    WHERE h.variable_name = 'Stage' AND q.variable_name = 'Discharge' AND h.data_value > 0 AND q.data_value > 0
)
SELECT source_name, site_id, count(*) AS pairs, exp(regr_intercept(y, x)) AS coefficient,
       regr_slope(y, x) AS exponent, regr_r2(y, x) AS r_squared
FROM pairs GROUP BY source_name, site_id HAVING count(*) >= 30 AND min(x) < max(x) AND min(y) < max(y)
