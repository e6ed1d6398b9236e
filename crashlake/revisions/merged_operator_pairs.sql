-- The members of the operator dimension after the feed is merged. Their key values are open.
-- uses: dim_operator, usable_revisions, curated_rows of usable_revisions
WITH pairs AS (
    SELECT country, operator, false AS from_feed FROM dim_operator
    UNION ALL
    SELECT CASE WHEN contains(location, ',') THEN trim(string_split(location, ',')[-1], ' ') END, operator, true
    FROM curated_rows_of_usable_revisions
    WHERE change_kind = 'upsert' AND crash_date IS NOT NULL AND operator IS NOT NULL
)
SELECT country, operator, bool_and(from_feed) AS is_new FROM pairs GROUP BY country, operator
