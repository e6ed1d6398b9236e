-- uses: delivered_texts, curated_rows of delivered_texts
SELECT file_id, crash_date, location, operator, type, aircraft_maker, aboard, fatalities, ground, survivors, is_fatal,
       crash_severity, year
FROM curated_rows_of_delivered_texts
