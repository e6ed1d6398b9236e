-- The rows that each model of the star has when it is built from the curated rows in {source}.
SELECT unnest(['fact_crashes', 'dim_aircraft', 'dim_operator', 'dim_date']) AS model,
       unnest([count(*), count(DISTINCT type),
               count(DISTINCT [operator, CASE WHEN contains(location, ',')
                                              THEN trim(string_split(location, ',')[-1], ' ') END])
                   FILTER (operator IS NOT NULL),
               count(DISTINCT crash_date)]) AS n_rows
FROM {source}
WHERE year IS NOT NULL
