-- uses: curated_rows of crash_reports
SELECT report_id,
       concat_ws(',',
           CASE WHEN typed.crash_date IS NULL THEN 'bad_date' END,
           CASE WHEN coalesce(raw.aboard, '') = '' OR coalesce(raw.fatalities, '') = '' THEN 'missing_count' END,
           CASE WHEN raw.aboard <> '' AND typed.aboard IS NULL OR raw.fatalities <> '' AND typed.fatalities IS NULL
                  OR raw.ground <> '' AND typed.ground IS NULL THEN 'bad_count' END,
           CASE WHEN typed.aboard < 0 OR typed.fatalities < 0 OR typed.ground < 0 THEN 'negative_count' END,
           CASE WHEN typed.aboard = 0 THEN 'none_aboard' END,
           CASE WHEN typed.fatalities > typed.aboard THEN 'excess_fatalities' END) AS reasons,
       raw.date, raw.aboard, raw.fatalities, raw.ground
FROM crash_reports raw JOIN curated_rows_of_crash_reports typed USING (report_id)
WHERE reasons <> ''
