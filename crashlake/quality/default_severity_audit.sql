-- uses: curate_reports
WITH marked AS (SELECT *, crash_severity = 'High' AS high FROM curate_reports)
SELECT year, count(*) AS n_rows, count(*) FILTER (high) AS n_high,
       count(*) FILTER (high AND fatalities IS NULL) AS n_unknown_fatalities,
       count(*) FILTER (high AND fatalities IS NOT NULL AND aboard IS NULL) AS n_unknown_aboard,
       count(*) FILTER (high AND fatalities IS NOT NULL AND aboard = 0) AS n_zero_aboard,
       count(*) FILTER (high AND fatalities IS NOT NULL AND aboard <> 0) AS n_measured,
       (n_unknown_fatalities + n_unknown_aboard + n_zero_aboard) / nullif(n_high, 0) AS default_share
FROM marked
GROUP BY year
