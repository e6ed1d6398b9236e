-- uses: crashes
SELECT crash_date, location, country, operator, type AS aircraft_type, aboard, fatalities, ground, survivors,
       is_fatal, crash_severity, year
FROM crashes
