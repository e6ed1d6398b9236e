-- uses: register_partitions
SELECT schemaname, tablename, partition_year FROM register_partitions WHERE added
