WITH firsts AS (
    SELECT regexp_replace(object_key, '[^/]*$', '') AS folder, object_key, file_schema
    FROM lake_objects
    WHERE ends_with(object_key, '.parquet')
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY object_key) = 1
), listed AS (
    SELECT object_key, generate_subscripts(file_schema, 1) AS position, unnest(file_schema) AS entry FROM firsts
)
SELECT folder, object_key, position::INTEGER AS position, entry.name AS column_name, entry.dtype AS data_type
FROM firsts LEFT JOIN listed USING (object_key)
