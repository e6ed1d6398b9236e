-- uses: archived_texts, curated_rows of archived_texts
SELECT crash_date, location, operator, type, aircraft_maker, aboard, fatalities, ground, survivors, is_fatal,
       crash_severity, year
FROM curated_rows_of_archived_texts
