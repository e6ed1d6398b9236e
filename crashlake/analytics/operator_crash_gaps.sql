-- uses: crashes
SELECT report_id, operator, crash_date, row_number() OVER earlier AS crash_no,
       (crash_date - lag(crash_date) OVER earlier)::INTEGER AS days_since_crash,
       (crash_date - max(crash_date) FILTER (fatalities > 0) OVER earlier)::INTEGER AS days_since_fatal
FROM crashes
WHERE operator IS NOT NULL
WINDOW earlier AS (PARTITION BY operator ORDER BY crash_date, report_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
