WITH placed AS (
    SELECT file_path, row_no, crash_date,
           TRY_CAST(regexp_extract('/' || lower(file_path), '/year=(\d{4})/', 1) AS INTEGER) AS path_year,
           TRY_CAST(regexp_extract('/' || lower(file_path), '/month=(\d{1,2})/', 1) AS INTEGER) AS path_month
    FROM archive_rows
)
SELECT *, CASE WHEN crash_date IS NULL AND path_year IS NOT NULL THEN 'undated'
               WHEN crash_date IS NOT NULL AND path_year IS NULL THEN 'unfiled'
               WHEN year(crash_date) <> path_year THEN 'wrong_year'
               WHEN month(crash_date) <> path_month THEN 'wrong_month' END AS problem
FROM placed
WHERE problem IS NOT NULL
