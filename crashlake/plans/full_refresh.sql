-- Empty text has become null on its way through the CSV, so it reaches no dimension.
-- uses: curate_reports, crashes, dim_aircraft, dim_operator, dim_date
SELECT 'raw' AS layer, count(*) AS n_rows, NULL::BIGINT AS fatalities FROM crash_reports
UNION ALL SELECT 'curated', count(*), coalesce(sum(fatalities), 0)::BIGINT FROM curate_reports
UNION ALL SELECT unnest(['catalog', 'staging', 'fact']), count(*), coalesce(sum(fatalities), 0)::BIGINT FROM crashes
UNION ALL SELECT 'dim_aircraft', count(*), NULL FROM dim_aircraft WHERE full_type <> ''
UNION ALL SELECT 'dim_operator', count(*), NULL FROM dim_operator WHERE operator <> ''
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'survival', count(*), NULL FROM survival_counts
