-- uses: crashes
WITH searched AS (
    SELECT decade, fatalities, [lower(word) FOR word IN regexp_extract_all(summary, '[A-Za-z]+')] AS words,
           unnest(['weather', 'fog', 'engine', 'fire', 'fuel', 'ice', 'stall', 'fatigue', 'collision']) AS term
    FROM crashes
    WHERE summary <> ''
)
SELECT decade, term, count(*) FILTER (list_contains(words, term)) AS n_crashes, n_crashes / count(*) AS share,
       coalesce(sum(fatalities) FILTER (list_contains(words, term)), 0)::BIGINT AS fatalities
FROM searched
GROUP BY decade, term
