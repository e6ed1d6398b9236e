WITH split AS (
    SELECT *, string_split(lower(file_path), '/') AS parts FROM archive_rows WHERE ends_with(file_path, '.parquet')
)
SELECT crash_date, location, operator, type, aboard, fatalities, ground,
       parts[-2][7:]::INTEGER AS month, parts[-3][6:]::INTEGER AS year
FROM split
WHERE regexp_full_match(parts[-3], 'year=\d{4}') AND regexp_full_match(parts[-2], 'month=\d{1,2}')
