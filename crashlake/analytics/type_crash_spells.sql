-- uses: crashes
WITH gaps AS (
    SELECT *, crash_date - lag(crash_date) OVER (PARTITION BY type ORDER BY crash_date) AS gap
    FROM crashes
    WHERE type <> ''
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY type ORDER BY crash_date) AS spell FROM gaps
)
SELECT type AS aircraft_type, min(crash_date) AS start_date, max(crash_date) AS end_date, count(*) AS n_crashes,
       count(DISTINCT operator) AS n_operators, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
FROM numbered
GROUP BY type, spell
HAVING count(*) >= 3
