-- uses: fact_crashes
WITH facts AS (SELECT *, year NOT IN (1981, 2009) AS stays FROM fact_crashes)
SELECT unnest(['stage_crashes', 'fact_crashes']) AS model, year, count(*) AS rows_before,
       count(*) FILTER (stays) AS rows_after, coalesce(sum(fatalities) FILTER (stays), 0)::BIGINT AS fatalities_after
FROM facts GROUP BY year
UNION ALL
SELECT 'dim_date', year, count(DISTINCT crash_date), count(DISTINCT crash_date) FILTER (stays), NULL
FROM facts GROUP BY year
UNION ALL
SELECT 'dim_aircraft', NULL, count(DISTINCT aircraft_type), count(DISTINCT aircraft_type) FILTER (stays), NULL
FROM facts
UNION ALL
SELECT 'dim_operator', NULL, count(DISTINCT (country, operator)),
       count(DISTINCT (country, operator)) FILTER (stays), NULL
FROM facts WHERE operator IS NOT NULL
