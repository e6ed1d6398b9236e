SELECT *, count(*) OVER (PARTITION BY file_path) AS file_rows
FROM archive_rows
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY row_no) <= 5
