-- uses: curated_rows of crash_reports
SELECT report_id, crash_date, location, operator, type, aircraft_maker, aboard, fatalities, ground, survivors,
       is_fatal, crash_severity, year
FROM curated_rows_of_crash_reports
