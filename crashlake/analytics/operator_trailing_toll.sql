-- uses: crashes
SELECT DISTINCT operator, crash_date, count(*) OVER (PARTITION BY operator, crash_date) AS n_crashes,
       count(*) OVER period AS crashes_365d, coalesce(sum(fatalities) OVER period, 0)::BIGINT AS fatalities_365d,
       max(fatalities) OVER period AS worst_365d
FROM crashes
WHERE operator IS NOT NULL
WINDOW period AS (PARTITION BY operator ORDER BY crash_date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW)
