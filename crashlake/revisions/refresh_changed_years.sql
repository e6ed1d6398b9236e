-- uses: usable_revisions, merge_revisions, curated_rows of crash_reports
WITH states AS (
    SELECT report_id, year, fatalities, false AS afterwards FROM curated_rows_of_crash_reports
    UNION ALL SELECT report_id, year, fatalities, true FROM merge_revisions
)
SELECT year, count(*) FILTER (NOT afterwards) AS rows_before, count(*) FILTER (afterwards) AS rows_after,
       coalesce(sum(fatalities) FILTER (afterwards), 0)::BIGINT AS fatalities_after,
       bool_or(report_id IN (SELECT report_id FROM usable_revisions)) AS rewritten
FROM states
GROUP BY year
