-- uses: table_objects
WITH sides AS (
    SELECT schemaname, tablename, object_key, unnest(['file', 'table']) AS side,
           unnest([file_schema, declared_schema]) AS entries
    FROM table_objects
    WHERE file_schema IS NOT NULL
), listed AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM sides
), compared AS (
    SELECT schemaname, tablename, object_key, lower(entry.name) AS column_name,
           arg_min(lower(entry.dtype), position) FILTER (side = 'file') AS file_type,
           arg_min(lower(entry.dtype), position) FILTER (side = 'table') AS declared_type
    FROM listed
    WHERE entry.name IS NOT NULL AND entry.dtype IS NOT NULL
    GROUP BY ALL
)
SELECT schemaname, tablename, column_name, file_type, declared_type,
       CASE WHEN file_type IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'extra' ELSE 'retyped' END AS issue,
       count(*) AS n_files, min(object_key) AS first_key
FROM compared
WHERE file_type IS DISTINCT FROM declared_type
GROUP BY ALL
