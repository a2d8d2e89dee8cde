-- needs: relational_readings
FROM relational_readings WHERE clean
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY value_id DESC, source_name DESC) = 1
