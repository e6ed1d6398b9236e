WITH locations AS (
    SELECT CASE WHEN ends_with(location, '/') THEN location ELSE location || '/' END AS root, is_table
    FROM (SELECT location, true AS is_table FROM catalog_tables UNION SELECT location, false FROM catalog_partitions)
), covered AS (
    SELECT object_key, size_bytes, modified_at, max(root) FILTER (is_table) AS table_root,
           count(*) FILTER (NOT is_table) > 0 AS in_use, contains('/' || object_key, '/_temporary/') AS unfinished
    FROM lake_objects LEFT JOIN locations ON starts_with(object_key, root)
    WHERE modified_at < (SELECT max(modified_at) FROM lake_objects) - INTERVAL 168 HOURS
      AND string_split(object_key, '/')[-1] NOT IN ('', '_SUCCESS')
    GROUP BY object_key, size_bytes, modified_at
)
SELECT object_key,
       CASE WHEN unfinished THEN 'unfinished' WHEN table_root IS NULL THEN 'no_table' ELSE 'unregistered' END AS reason,
       table_root, size_bytes, modified_at
FROM covered
WHERE unfinished OR NOT in_use
