-- Every table with each object under its root, and the rest of the object's key.
WITH rooted AS (
    SELECT *, CASE WHEN ends_with(location, '/') THEN location ELSE location || '/' END AS root FROM catalog_tables
)
SELECT schemaname, tablename, declared_schema, root, object_key, file_schema, object_key[length(root) + 1:] AS rest
FROM rooted JOIN lake_objects ON starts_with(object_key, root)
