-- uses: crashes
WITH RECURSIVE marked AS MATERIALIZED (
    SELECT report_id, crash_date, nullif(upper(regexp_replace(registration, '[^A-Za-z0-9]', '', 'g')), '') AS mark,
           nullif(lower(trim(operator, ' ')), '') AS operator, nullif(lower(trim(location, ' ')), '') AS location
    FROM crashes
), links AS MATERIALIZED (
    SELECT a.report_id AS source, b.report_id AS target
    FROM marked a JOIN marked b USING (mark) WHERE abs(a.crash_date - b.crash_date) <= 1
    UNION
    SELECT a.report_id, b.report_id
    FROM marked a JOIN marked b USING (operator, location) WHERE abs(a.crash_date - b.crash_date) <= 1
), reached(report_id, origin) AS (
    SELECT report_id, report_id FROM marked
    UNION
    SELECT target, origin FROM reached JOIN links ON source = report_id WHERE origin < target
), labelled AS (
    SELECT report_id, min(origin) AS cluster_id FROM reached GROUP BY report_id
)
SELECT report_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       min(crash_date) OVER (PARTITION BY cluster_id) AS first_date
FROM labelled JOIN marked USING (report_id)
