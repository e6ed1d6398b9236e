-- uses: fact_crashes, dim_aircraft, dim_operator, dim_date
WITH checks AS (
    SELECT 'aircraft_unique' AS check_name, count(*) AS n_checked, count(*) FILTER (n > 1) AS n_failed
    FROM (SELECT count(*) AS n FROM dim_aircraft GROUP BY full_type)
    UNION ALL SELECT 'date_unique', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dim_date GROUP BY date)
    UNION ALL SELECT 'operator_pair_unique', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dim_operator GROUP BY country, operator)
    UNION ALL SELECT 'operator_unique', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dim_operator GROUP BY operator)
    UNION ALL SELECT 'fact_aircraft', count(*), count(*) - count(full_type)
    FROM fact_crashes LEFT JOIN dim_aircraft ON aircraft_type = full_type
    UNION ALL SELECT 'fact_date', count(*), count(*) - count(date)
    FROM fact_crashes LEFT JOIN dim_date ON crash_date = date
    UNION ALL SELECT 'fact_operator', count(*), count(*) - count(d.operator)
    FROM fact_crashes f LEFT JOIN dim_operator d ON f.operator = d.operator AND f.country IS NOT DISTINCT FROM d.country
)
SELECT *, n_failed = 0 AS passed FROM checks
