WITH revisions AS (
    SELECT DISTINCT revision_id, report_id, revised_at, received_at FROM report_revisions
), measured AS (
    SELECT *, (epoch_us(received_at) - epoch_us(revised_at)) / 1e6 AS lag,
           EXISTS (SELECT 1 FROM revisions other
                   WHERE other.report_id = own.report_id
                     AND other.revised_at > own.revised_at AND other.received_at < own.received_at) AS overtaken
    FROM revisions own
)
SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_month, count(*) AS n_revisions,
       count(*) - count(revised_at) AS n_unstamped, count(*) FILTER (lag > 3600) AS n_late,
       count(*) FILTER (overtaken) AS n_overtaken, median(lag) AS median_lag, max(lag) AS max_lag
FROM measured
GROUP BY 1
