-- The Parquet files that no "_" or "." segment hides, with their folder.
SELECT *, regexp_replace(object_key, '[^/]*$', '') AS folder
FROM lake_objects
WHERE ends_with(object_key, '.parquet')
  AND len([part FOR part IN string_split(object_key, '/') IF part[1] IN ('_', '.')]) = 0
