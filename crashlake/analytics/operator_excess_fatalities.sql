-- uses: crashes
WITH rated AS (
    SELECT *, sum(fatalities) OVER peers / sum(aboard) OVER peers AS rate
    FROM crashes
    WHERE plausible
    WINDOW peers AS (PARTITION BY aircraft_maker, decade)
)
SELECT operator, count(*) AS n_crashes, sum(fatalities)::BIGINT AS observed, sum(aboard * rate) AS expected,
       observed / nullif(expected, 0) AS ratio
FROM rated
WHERE operator IS NOT NULL
GROUP BY operator
