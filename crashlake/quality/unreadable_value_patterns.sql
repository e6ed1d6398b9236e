-- uses: curated_rows of crash_reports
WITH cells AS (
    SELECT unnest(['date', 'aboard', 'fatalities', 'ground']) AS column_name,
           unnest([raw.date, raw.aboard, raw.fatalities, raw.ground]) AS value,
           unnest([typed.year, typed.aboard, typed.fatalities, typed.ground]) AS parsed
    FROM crash_reports raw JOIN curated_rows_of_crash_reports typed USING (report_id)
)
SELECT column_name, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS pattern,
       count(*) AS n_values, count(DISTINCT value) AS n_distinct, min(value) AS example
FROM cells
WHERE value IS NOT NULL AND parsed IS NULL
GROUP BY ALL
