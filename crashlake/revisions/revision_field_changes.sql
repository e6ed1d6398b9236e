-- uses: report_steps
WITH compared AS (
    SELECT later.revision_id,
           unnest(['date', 'location', 'operator', 'type', 'aboard', 'fatalities', 'ground']) AS field,
           later.report_id, unnest(earlier.texts) AS old_value, unnest(later.texts) AS new_value
    FROM report_steps later
    JOIN report_steps earlier ON earlier.report_id = later.report_id AND earlier.step = later.step - 1
    WHERE earlier.change_kind = 'upsert' AND later.change_kind = 'upsert'
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
