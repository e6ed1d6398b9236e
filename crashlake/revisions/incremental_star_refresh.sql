-- uses: curate_reports, merge_revisions, star_sizes of curate_reports, star_sizes of merge_revisions
SELECT model, published.n_rows AS rows_before, merged.n_rows AS rows_after
FROM star_sizes_of_curate_reports published JOIN star_sizes_of_merge_revisions merged USING (model)
