-- uses: usable_revisions, merge_revisions, curated_rows of crash_reports
SELECT published.crash_severity AS published_severity, merged.crash_severity AS current_severity,
       count(*) AS n_reports, coalesce(sum(published.fatalities), 0)::BIGINT AS published_fatalities,
       coalesce(sum(merged.fatalities), 0)::BIGINT AS current_fatalities
FROM (SELECT DISTINCT report_id FROM usable_revisions)
LEFT JOIN curated_rows_of_crash_reports published USING (report_id)
LEFT JOIN merge_revisions merged USING (report_id)
GROUP BY 1, 2
