-- uses: usable_revisions, curated_rows of usable_revisions, curated_rows of crash_reports
SELECT revision_id, report_id, published.fatalities AS published_fatalities, revised.fatalities AS revised_fatalities,
       published.crash_severity AS published_severity, revised.crash_severity AS revised_severity
FROM curated_rows_of_usable_revisions revised JOIN curated_rows_of_crash_reports published USING (report_id)
WHERE change_kind = 'upsert' AND revised.fatalities > published.fatalities
