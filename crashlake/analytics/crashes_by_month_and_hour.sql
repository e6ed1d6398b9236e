-- uses: crashes
SELECT month(crash_date)::INTEGER AS month,
       CASE WHEN regexp_full_match(time, '\d\d?:\d\d') AND TRY_CAST(time[:-4] AS INTEGER) <= 23 AND time[-2:] <= '59'
            THEN TRY_CAST(time[:-4] AS INTEGER) END AS hour,
       count(*) AS n_crashes, count(*) FILTER (fatalities > 0) AS n_fatal,
       sum(fatalities) FILTER (plausible) / sum(aboard) FILTER (plausible) * 100 AS fatality_rate
FROM crashes
GROUP BY 1, 2
