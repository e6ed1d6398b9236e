-- uses: crashes, resolve_countries
SELECT resolved_country, decade, count(DISTINCT country) AS n_spellings, count(*) AS n_crashes,
       coalesce(sum(crashes.fatalities), 0)::BIGINT AS fatalities
FROM crashes LEFT JOIN resolve_countries USING (country)
GROUP BY resolved_country, decade
