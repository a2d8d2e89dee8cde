-- needs: combined_catalog
SELECT series_id, ts,
       CASE WHEN NOT EXISTS (FROM combined_catalog c WHERE c.series_id = p.series_id AND no_data_value = p.value)
            THEN p.value END AS value,
       utc_offset, EXISTS (FROM combined_catalog c WHERE c.series_id = p.series_id) AS catalogued
FROM stored_points p
