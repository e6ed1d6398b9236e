-- uses: crashes
SELECT type AS full_type, aircraft_maker, count(*) AS n_crashes, min(crash_date) AS first_date,
       max(crash_date) AS last_date
FROM crashes
WHERE type IS NOT NULL
GROUP BY type, aircraft_maker
