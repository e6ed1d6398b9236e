-- uses: merge_revisions
SELECT year, crash_severity, count(*) AS n_crashes, coalesce(sum(aboard), 0)::BIGINT AS aboard,
       coalesce(sum(fatalities), 0)::BIGINT AS fatalities
FROM merge_revisions
WHERE year IS NOT NULL
GROUP BY year, crash_severity
