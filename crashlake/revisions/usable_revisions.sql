SELECT DISTINCT * FROM report_revisions WHERE change_kind IN ('upsert', 'delete') AND revised_at IS NOT NULL
