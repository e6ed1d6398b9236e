-- uses: crashes
WITH ranked AS (
    SELECT decade, type AS aircraft_type, count(*) AS n_crashes,
           (rank() OVER (PARTITION BY decade ORDER BY count(*) DESC))::INTEGER AS type_rank,
           count(*) / sum(count(*)) OVER (PARTITION BY decade) AS share
    FROM crashes
    WHERE type <> ''
    GROUP BY decade, type
)
SELECT ranked.*, earlier.type_rank AS previous_rank
FROM ranked
LEFT JOIN ranked earlier ON earlier.aircraft_type = ranked.aircraft_type AND earlier.decade = ranked.decade - 10
WHERE ranked.type_rank <= 10
