-- uses: data_files
WITH located AS (
    SELECT *, string_split(folder, '/') AS parts,
           list_position([lower(part[:5]) FOR part IN string_split(folder, '/')], 'year=') AS depth
    FROM data_files
)
SELECT coalesce(array_to_string([part || '/' FOR part IN parts[:depth - 1]], ''), '') AS root,
       parts[depth][6:] AS year_text, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
       coalesce(sum(num_rows), 0)::BIGINT AS n_rows, count(*) - count(num_rows) AS n_unreadable,
       max(modified_at) AS last_modified
FROM located
WHERE depth IS NOT NULL
GROUP BY 1, 2
