-- uses: crashes
WITH tolls AS (
    SELECT *, fatalities::BIGINT + coalesce(ground, 0) AS toll
    FROM crashes
    WHERE fatalities IS NOT NULL AND country <> ''
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY toll DESC, crash_date, report_id))::INTEGER AS position,
       report_id, crash_date, operator, toll
FROM tolls
QUALIFY position <= 10
