-- uses: crashes
WITH tolls AS (
    SELECT operator, sum(fatalities)::BIGINT AS fatalities
    FROM crashes
    WHERE operator IS NOT NULL AND fatalities > 0
    GROUP BY operator
)
SELECT *, row_number() OVER ranking AS position, fatalities / sum(fatalities) OVER () AS share,
       sum(fatalities) OVER ranking / sum(fatalities) OVER () AS cumulative_share
FROM tolls
WINDOW ranking AS (ORDER BY fatalities DESC, operator)
