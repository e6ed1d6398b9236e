-- uses: crashes
WITH records AS (
    SELECT crash_date, report_id, operator, fatalities
    FROM crashes
    WHERE fatalities > 0
    QUALIFY fatalities > coalesce(max(fatalities) OVER (ORDER BY crash_date, fatalities DESC, report_id
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT *, lag(fatalities) OVER (ORDER BY crash_date) AS previous_record,
       (lead(crash_date) OVER (ORDER BY crash_date) - crash_date)::INTEGER AS days_held
FROM records
