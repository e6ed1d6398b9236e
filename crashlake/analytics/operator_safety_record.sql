-- uses: crashes
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY operator, type) AS type_crashes FROM crashes WHERE operator IS NOT NULL
)
SELECT operator, count(*) AS n_crashes,
       count(*) FILTER (crash_severity = 'None') AS n_none, count(*) FILTER (crash_severity = 'Low') AS n_low,
       count(*) FILTER (crash_severity = 'Medium') AS n_medium, count(*) FILTER (crash_severity = 'High') AS n_high,
       coalesce(sum(fatalities), 0)::BIGINT AS fatalities, min(crash_date) AS first_date, max(crash_date) AS last_date,
       count(DISTINCT type) AS n_types,
       first(type ORDER BY type_crashes DESC, type) FILTER (type IS NOT NULL) AS main_type
FROM counted
GROUP BY operator
