-- uses: table_objects
WITH stored AS (
    SELECT schemaname, tablename, rest[6:9]::INTEGER AS year, count(*) AS n_files, list(root || rest[:10]) AS folders
    FROM table_objects
    WHERE regexp_matches(rest, '^(?i)year=\d{4}/') AND ends_with(object_key, '.parquet')
    GROUP BY ALL
), registered AS (
    SELECT schemaname, tablename, partition_year AS year,
           CASE WHEN ends_with(location, '/') THEN location ELSE location || '/' END AS folder
    FROM catalog_partitions
)
SELECT schemaname, tablename, year, coalesce(n_files, 0) AS n_files,
       CASE WHEN folder IS NULL THEN 'missing' WHEN folders IS NULL THEN 'stale'
            WHEN NOT list_contains(folders, folder) THEN 'misdirected' ELSE 'ok' END AS status
FROM stored FULL JOIN registered USING (schemaname, tablename, year)
