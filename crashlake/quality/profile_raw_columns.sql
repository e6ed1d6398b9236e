-- Every column gets a row, also when the table has none.
WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM crash_reports UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (report_id))))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS n_empty, count(value) AS n_distinct,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM (DESCRIBE crash_reports) LEFT JOIN counted USING (column_name)
WHERE column_name <> 'report_id'
GROUP BY column_name
