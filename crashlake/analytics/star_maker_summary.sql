-- uses: crashes
WITH totals AS (
    SELECT aircraft_maker, decade, count(*) AS n_crashes, count(DISTINCT type) AS n_types,
           count(DISTINCT operator) AS n_operators, count(DISTINCT country) AS n_countries,
           coalesce(sum(aboard) FILTER (plausible), 0)::BIGINT AS aboard,
           coalesce(sum(survivors) FILTER (plausible), 0)::BIGINT AS survivors
    FROM crashes
    WHERE type IS NOT NULL AND operator IS NOT NULL
    GROUP BY aircraft_maker, decade
)
SELECT *, survivors / nullif(aboard, 0) * 100 AS survival_rate FROM totals
