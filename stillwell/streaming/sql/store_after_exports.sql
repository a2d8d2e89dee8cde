-- needs: marked_exports
SELECT series_id, ts, value, utc_offset FROM marked_exports WHERE mark IS NULL OR ts >= mark
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY export_no DESC, value_id DESC) = 1
