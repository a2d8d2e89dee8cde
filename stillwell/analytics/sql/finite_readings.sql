-- Each ODM1 row with a time and a finite value and offset, once, with its UTC time where the offset is plausible.
SELECT DISTINCT *,
       CASE WHEN abs(utc_offset) <= 24 THEN local_date_time - to_minutes(round(utc_offset * 60)::BIGINT) END AS utc
FROM odm1_values WHERE local_date_time IS NOT NULL AND isfinite(data_value) AND isfinite(utc_offset)
