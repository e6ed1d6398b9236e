-- uses: crashes
WITH RECURSIVE marked AS MATERIALIZED (
    SELECT report_id, crash_date, nullif(upper(regexp_replace(registration, '[^A-Za-z0-9]', '', 'g')), '') AS mark,
           nullif(upper(regexp_replace(serial_no, '[^A-Za-z0-9]', '', 'g')), '') AS serial,
           nullif(aircraft_maker, '') AS maker
    FROM crashes
), links AS MATERIALIZED (
    SELECT a.report_id AS source, b.report_id AS target FROM marked a JOIN marked b USING (mark)
    UNION
    SELECT a.report_id, b.report_id FROM marked a JOIN marked b USING (serial, maker)
), reached(report_id, origin) AS (
    SELECT report_id, report_id FROM marked
    UNION
    SELECT target, origin FROM reached JOIN links ON source = report_id WHERE origin < target
), labelled AS (
    SELECT report_id, min(origin) AS airframe_id FROM reached GROUP BY report_id
)
SELECT report_id, airframe_id, count(*) OVER (PARTITION BY airframe_id) AS n_reports,
       row_number() OVER (PARTITION BY airframe_id ORDER BY crash_date, report_id) AS report_no
FROM labelled JOIN marked USING (report_id)
