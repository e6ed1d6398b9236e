-- uses: curate_reports, curate_landed_files, backfill_archive_columns
WITH sourced AS (
    SELECT 1 AS rank, 'published' AS source, * FROM curate_reports
    UNION ALL BY NAME SELECT 2 AS rank, 'landed' AS source, * FROM curate_landed_files
    UNION ALL BY NAME SELECT 3 AS rank, 'archive' AS source, * FROM backfill_archive_columns
), merged AS (
    SELECT crash_date, location, operator, type,
           first(aboard ORDER BY aboard IS NULL, rank, aboard DESC) AS aboard,
           first(fatalities ORDER BY fatalities IS NULL, rank, fatalities DESC) AS fatalities,
           first(ground ORDER BY ground IS NULL, rank, ground DESC) AS ground,
           first(source ORDER BY rank) AS source, count(*) FILTER (rank = 1) AS n_published,
           count(*) FILTER (rank = 2) AS n_landed, count(*) FILTER (rank = 3) AS n_archive,
           greatest(count(DISTINCT aboard), count(DISTINCT fatalities), count(DISTINCT ground)) > 1 AS disputed
    FROM sourced
    WHERE crash_date IS NOT NULL
    GROUP BY crash_date, location, operator, type
)
SELECT crash_date, location, operator, type, aboard, fatalities, ground,
       CASE WHEN fatalities = 0 THEN 'None'
            WHEN round(fatalities / nullif(aboard, 0) * 100, 1) < 5 THEN 'Low'
            WHEN round(fatalities / nullif(aboard, 0) * 100, 1) < 30 THEN 'Medium'
            ELSE 'High' END AS crash_severity,
       year(crash_date)::INT AS year, source, n_published, n_landed, n_archive, disputed
FROM merged
