WITH nested AS (
    SELECT *, regexp_extract(file_path, 'Year=([^/]*)', 1) AS year_text
    FROM archive_rows
    WHERE ends_with(file_path, '.parquet') AND contains(file_path, 'data.parquet/')
)
SELECT crash_date, location, operator, type, aboard, fatalities, ground, year_text::INTEGER AS year
FROM nested
WHERE regexp_full_match(year_text, '\d{4}')
