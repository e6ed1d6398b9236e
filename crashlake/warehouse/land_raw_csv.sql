SELECT report_id, nullif(COLUMNS(* EXCLUDE (report_id)), '') FROM crash_reports
