-- uses: crashes
WITH centred AS (
    SELECT report_id, type AS aircraft_type, aboard, median(aboard) OVER (PARTITION BY type) AS median_aboard
    FROM crashes
    WHERE aboard > 0 AND type <> ''
    QUALIFY count(*) OVER (PARTITION BY type) >= 10
)
SELECT *, median(abs(aboard - median_aboard)) OVER (PARTITION BY aircraft_type) AS median_deviation
FROM centred
QUALIFY abs(aboard - median_aboard) > 5 * greatest(median_deviation, 1)
