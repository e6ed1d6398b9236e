WITH named AS (
    SELECT schemaname, tablename, regexp_extract(lower(location), 'year=(\d{4})', 1)::INTEGER AS year,
           count(*) AS n_locations
    FROM catalog_partitions
    WHERE regexp_matches(lower(location), 'year=\d{4}')
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY schemaname, tablename ORDER BY year))::INTEGER AS drop_order,
       EXISTS (SELECT 1 FROM catalog_partitions p
               WHERE p.schemaname = named.schemaname AND p.tablename = named.tablename
                 AND p.partition_year = named.year) AS registered
FROM named
