-- The curation rules: every column of {source}, with typed counts and the derived columns.
WITH typed AS (
    SELECT * EXCLUDE (aboard, fatalities, ground),
           CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4}')
                THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS crash_date,
           CASE WHEN regexp_full_match(COLUMNS('^(aboard|fatalities|ground)$'), '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                THEN TRY_CAST(regexp_replace(COLUMNS('^(aboard|fatalities|ground)$'),
                                             '(?s)^\s*([+-]?)(\d*).*', '\10\2') AS INTEGER) END
    FROM {source}
)
SELECT *,
       split_part(type, ' ', 1) AS aircraft_maker,
       TRY_CAST(CAST(aboard AS BIGINT) - fatalities AS INTEGER) AS survivors,
       fatalities > 0 AS is_fatal,
       CASE WHEN fatalities = 0 THEN 'None'
            WHEN round(fatalities / nullif(aboard, 0) * 100, 1) < 5 THEN 'Low'
            WHEN round(fatalities / nullif(aboard, 0) * 100, 1) < 30 THEN 'Medium'
            ELSE 'High' END AS crash_severity,
       CAST(year(crash_date) AS INTEGER) AS year
FROM typed
