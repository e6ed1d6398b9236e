-- uses: stage_crashes, fact_crashes, dim_aircraft, dim_operator, dim_date
-- uses: column_fill of stage_crashes, column_fill of fact_crashes, column_fill of dim_aircraft
-- uses: column_fill of dim_operator, column_fill of dim_date
SELECT *, column_name <> 'aircraft_type_full' AS documented, 'Curated crash records that have a year' AS description
FROM column_fill_of_stage_crashes
UNION ALL SELECT *, NULL, 'One row per reported crash, with its country and head counts'
FROM column_fill_of_fact_crashes
UNION ALL SELECT *, NULL, 'Every aircraft type that crashed, with its maker' FROM column_fill_of_dim_aircraft
UNION ALL SELECT *, NULL, 'Every operator with each country that it crashed in' FROM column_fill_of_dim_operator
UNION ALL SELECT *, NULL, 'Every day with a crash, split into year, month and day' FROM column_fill_of_dim_date
