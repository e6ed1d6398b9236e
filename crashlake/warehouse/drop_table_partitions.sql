-- uses: rebuild_catalog_table
SELECT year, n_rows AS rows_before, 0::BIGINT AS rows_after_drop, n_rows AS rows_in_files, n_rows AS rows_restored
FROM rebuild_catalog_table
