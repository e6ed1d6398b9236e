-- uses: report_steps, curated_rows of report_steps
WITH months AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS known_month
    FROM report_revisions
), states AS (
    SELECT *
    FROM months JOIN curated_rows_of_report_steps
      ON received_at IS NULL OR date_trunc('month', make_timestamp(epoch_us(received_at))) <= known_month
    QUALIFY step = max(step) OVER (PARTITION BY known_month, report_id)
)
SELECT known_month, year, count(*) AS n_crashes, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
FROM states
WHERE change_kind = 'upsert' AND year IS NOT NULL
GROUP BY known_month, year
