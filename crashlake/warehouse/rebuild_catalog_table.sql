-- uses: curate_reports
SELECT year, count(*) AS n_rows, sum(aboard)::BIGINT AS aboard, sum(fatalities)::BIGINT AS fatalities,
       min(crash_date) AS first_date, max(crash_date) AS last_date
FROM curate_reports
WHERE year >= 1000
GROUP BY year
