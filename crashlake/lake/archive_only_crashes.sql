-- uses: curate_reports
WITH archived AS (
    SELECT struct_pack(crash_date, location, operator, type, aboard, fatalities, ground) AS record, count(*) AS n
    FROM archive_rows GROUP BY 1
), published AS (
    SELECT struct_pack(crash_date, location, operator, type, aboard, fatalities, ground) AS record, count(*) AS n
    FROM curate_reports GROUP BY 1
)
SELECT unnest(archived.record), archived.n AS n_archive, coalesce(published.n, 0) AS n_current
FROM archived LEFT JOIN published ON archived.record IS NOT DISTINCT FROM published.record
WHERE archived.n > coalesce(published.n, 0)
