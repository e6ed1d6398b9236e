-- uses: table_objects
WITH folders AS (
    SELECT *, regexp_extract(rest, '^[^/]*/') AS name FROM table_objects
), offered AS (
    SELECT schemaname, tablename, regexp_extract(name, 'year=(\d{4})', 1)::INTEGER AS partition_year,
           min(root || name) AS location
    FROM folders
    WHERE regexp_matches(name, 'year=\d{4}')
    GROUP BY ALL
)
SELECT *, false AS added FROM catalog_partitions
UNION ALL
SELECT *, true FROM offered ANTI JOIN catalog_partitions USING (schemaname, tablename, partition_year)
