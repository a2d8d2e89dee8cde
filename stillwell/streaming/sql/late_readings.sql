-- needs: marked_exports
SELECT value_id, series_id, export_no, ts, value, mark FROM marked_exports WHERE ts < mark
