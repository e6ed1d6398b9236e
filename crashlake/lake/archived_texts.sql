-- The archived Parquet rows written as raw text, which the curation rules read back unchanged.
SELECT strftime(crash_date, '%m/%d/%Y') AS date, location, operator, type,
       aboard::VARCHAR AS aboard, fatalities::VARCHAR AS fatalities, ground::VARCHAR AS ground
FROM archive_rows
WHERE ends_with(file_path, '.parquet')
