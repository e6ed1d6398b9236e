-- uses: report_steps, curated_rows of report_steps
SELECT report_id, revision_id, crash_date, location, operator, type, aircraft_maker, aboard, fatalities, ground,
       survivors, is_fatal, crash_severity, year
FROM curated_rows_of_report_steps
QUALIFY step = max(step) OVER (PARTITION BY report_id) AND change_kind = 'upsert'
