-- uses: crashes
SELECT DISTINCT crash_date AS date, year, month(crash_date)::INTEGER AS month, day(crash_date)::INTEGER AS day
FROM crashes
