-- Every record of every delivery as a list of values. Record 1 is the header.
WITH split AS (
    SELECT file_id,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:[^"\r\n]|"[^"]*(?:"|$))+') AS records
    FROM landed_files
), records AS (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM split
)
SELECT file_id, record_no,
       [CASE WHEN starts_with(field, '"') THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
             ELSE field END
        FOR field IN regexp_extract_all(',' || record, ',((?:[^",]|"[^"]*(?:"|$))*)', 1)] AS fields
FROM records
