-- uses: delivered_texts, curated_rows of delivered_texts
SELECT file_name, year, file_id, count(*) AS n_rows, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
FROM curated_rows_of_delivered_texts
GROUP BY file_name, year, file_id
