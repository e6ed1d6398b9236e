-- uses: report_steps
WITH changes AS (
    SELECT * FROM report_steps QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY report_id ORDER BY step)
), ended AS (
    SELECT *, lead(revised_at) OVER (PARTITION BY report_id ORDER BY step) AS valid_to FROM changes
)
SELECT report_id, (row_number() OVER (PARTITION BY report_id ORDER BY step))::INTEGER AS version,
       revised_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       date, location, operator, type, aboard, fatalities, ground
FROM ended
WHERE change_kind = 'upsert'
