-- uses: crashes
WITH routed AS (
    SELECT *, [trim(stop, ' ') FOR stop IN string_split(route, ' - ') IF trim(stop, ' ') <> ''] AS stops FROM crashes
), legs AS (
    SELECT DISTINCT report_id, operator, crash_date, fatalities, unnest(stops) AS origin,
           unnest(stops[2:]) AS destination
    FROM routed
)
SELECT origin, destination, count(*) AS n_crashes, coalesce(sum(fatalities), 0)::BIGINT AS fatalities,
       count(DISTINCT operator) AS n_operators, max(crash_date) AS last_date
FROM legs
WHERE origin <> destination
GROUP BY origin, destination
