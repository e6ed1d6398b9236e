-- uses: landed_records
WITH headers AS (
    SELECT file_id, [lower(name) FOR name IN fields] AS names FROM landed_records WHERE record_no = 1
), measured AS (
    SELECT file_id, names, count(*) - 1 AS n_records,
           count(*) FILTER (len(fields) < len(names)) AS n_short, count(*) FILTER (len(fields) > len(names)) AS n_long
    FROM landed_records JOIN headers USING (file_id)
    GROUP BY file_id, names
)
SELECT file_id, coalesce(n_records, 0) AS n_records, coalesce(n_short, 0) AS n_short, coalesce(n_long, 0) AS n_long,
       coalesce(array_to_string([name FOR name IN ['date', 'location', 'operator', 'type', 'aboard', 'fatalities',
                                                   'ground'] IF NOT list_contains(coalesce(names, []), name)], ','),
                '') AS missing_columns,
       CASE WHEN names IS NULL THEN 'empty'
            WHEN missing_columns <> '' THEN 'bad_header'
            WHEN (length(csv_text) - length(replace(csv_text, '"', ''))) % 2 = 1 THEN 'truncated'
            WHEN n_short + n_long > 0 THEN 'ragged'
            ELSE 'ok' END AS status
FROM landed_files LEFT JOIN measured USING (file_id)
