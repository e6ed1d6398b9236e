-- The raw texts in the latest delivery of each file name, if its header has all of them.
-- uses: landed_records
WITH latest AS (
    SELECT file_id, file_name FROM landed_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
), headers AS (
    SELECT file_id, [lower(name) FOR name IN fields] AS names FROM landed_records WHERE record_no = 1
)
SELECT file_id, file_name,
       nullif(fields[list_position(names, 'date')], '') AS date,
       nullif(fields[list_position(names, 'location')], '') AS location,
       nullif(fields[list_position(names, 'operator')], '') AS operator,
       nullif(fields[list_position(names, 'type')], '') AS type,
       nullif(fields[list_position(names, 'aboard')], '') AS aboard,
       nullif(fields[list_position(names, 'fatalities')], '') AS fatalities,
       nullif(fields[list_position(names, 'ground')], '') AS ground
FROM landed_records JOIN latest USING (file_id) JOIN headers USING (file_id)
WHERE record_no > 1 AND list_has_all(names, ['date', 'location', 'operator', 'type', 'aboard', 'fatalities', 'ground'])
