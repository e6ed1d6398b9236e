-- uses: crashes, same_crash_clusters
WITH told AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY fatalities DESC NULLS LAST) = 1 AS counted
    FROM same_crash_clusters JOIN crashes USING (report_id)
)
SELECT year(first_date)::INTEGER AS year, count(*) FILTER (counted) AS n_accidents, count(*) AS n_reports,
       coalesce(sum(told.fatalities) FILTER (counted), 0)::BIGINT AS fatalities,
       coalesce(sum(told.fatalities), 0)::BIGINT AS reported_fatalities
FROM told
GROUP BY 1
