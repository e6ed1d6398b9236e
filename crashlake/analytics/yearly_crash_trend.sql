-- uses: crashes
WITH years AS (
    SELECT unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM crashes
), totals AS (
    SELECT year, count(report_id) AS n_crashes, count(*) FILTER (fatalities > 0) AS n_fatal,
           coalesce(sum(fatalities), 0)::BIGINT AS fatalities, coalesce(sum(ground), 0)::BIGINT AS ground
    FROM years LEFT JOIN crashes USING (year)
    GROUP BY year
)
SELECT *, n_crashes - lag(n_crashes) OVER (ORDER BY year) AS crash_change,
       avg(fatalities) OVER (ORDER BY year ROWS 4 PRECEDING) AS avg_fatalities_5y,
       (sum(fatalities) OVER (ORDER BY year))::BIGINT AS total_fatalities
FROM totals
