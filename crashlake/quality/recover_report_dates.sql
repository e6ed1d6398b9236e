-- uses: curated_rows of crash_reports
WITH undated AS (
    SELECT report_id, date AS raw_date, regexp_replace(trim(date, ' '), ' \d\d:\d\d$', '') AS bare,
           regexp_full_match(bare, '\d\d?/\d\d?/\d{4}') AS slashed
    FROM curated_rows_of_crash_reports
    WHERE crash_date IS NULL
), readings AS (
    SELECT *, CASE WHEN slashed THEN try_strptime(bare, '%m/%d/%Y') END AS month_first,
           CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN try_strptime(bare, '%Y-%m-%d') END AS iso,
           CASE WHEN slashed THEN try_strptime(bare, '%d/%m/%Y') END AS day_first
    FROM undated
)
SELECT report_id, raw_date,
       CASE WHEN month_first IS NOT NULL THEN 'month_first' WHEN iso IS NOT NULL THEN 'iso'
            WHEN day_first IS NOT NULL THEN 'day_first' ELSE 'none' END AS method,
       coalesce(month_first, iso, day_first)::DATE AS recovered_date
FROM readings
