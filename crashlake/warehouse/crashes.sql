-- The reports that have a valid date, with their country and decade.
-- uses: curated_rows of crash_reports
SELECT *,
       CASE WHEN contains(location, ',') THEN trim(string_split(location, ',')[-1], ' ') END AS country,
       year // 10 * 10 AS decade,
       coalesce(aboard > 0 AND fatalities BETWEEN 0 AND aboard, false) AS plausible
FROM curated_rows_of_crash_reports
WHERE crash_date IS NOT NULL
