-- Each report's publication as an upsert without a time, then its usable revisions, numbered in order.
-- uses: usable_revisions
WITH steps AS (
    SELECT * FROM usable_revisions
    UNION ALL BY NAME
    SELECT report_id, 'upsert' AS change_kind, date, location, operator, type, aboard, fatalities, ground
    FROM crash_reports
)
SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY revised_at NULLS FIRST, revision_id) AS step,
       CASE WHEN change_kind = 'upsert' THEN [date, location, operator, type, aboard, fatalities, ground] END AS texts
FROM steps
