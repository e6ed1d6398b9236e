-- uses: crashes
SELECT grouping(year, country, crash_severity)::INTEGER AS level, year, country, crash_severity, count(*) AS n_crashes,
       coalesce(sum(aboard), 0)::BIGINT AS aboard, coalesce(sum(fatalities), 0)::BIGINT AS fatalities,
       coalesce(sum(ground), 0)::BIGINT AS ground
FROM crashes
GROUP BY CUBE (year, country, crash_severity)
HAVING count(*) > 0
