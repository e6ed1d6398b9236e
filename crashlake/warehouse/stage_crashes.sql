-- uses: crashes
SELECT crash_date, location, operator, type AS aircraft_type_full, aircraft_maker, aboard, fatalities, ground,
       survivors, is_fatal, crash_severity, year
FROM crashes
