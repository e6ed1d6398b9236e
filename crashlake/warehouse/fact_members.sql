-- What the surrogate keys of each crash must lead back to. The key values themselves are open.
-- uses: crashes
SELECT report_id, fatalities, crash_date, type AS aircraft_type,
       CASE WHEN operator IS NOT NULL THEN country END AS country, operator
FROM crashes
