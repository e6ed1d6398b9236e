WITH files AS (
    SELECT file_path, regexp_replace(file_path, '[^/]*$', '') AS folder, count(*) AS n_rows,
           list_sort(list((crash_date, location, operator, type, aboard, fatalities, ground))) AS content
    FROM archive_rows
    GROUP BY file_path
)
SELECT file_path, min(file_path) OVER (PARTITION BY folder, content) AS kept_path, n_rows
FROM files
QUALIFY file_path <> kept_path
