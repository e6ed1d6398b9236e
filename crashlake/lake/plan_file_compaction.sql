-- uses: data_files
WITH placed AS (
    SELECT *, sum(size_bytes) OVER (PARTITION BY folder ORDER BY object_key) - size_bytes AS bytes_before
    FROM data_files
    WHERE size_bytes < 67108864 AND num_rows IS NOT NULL
)
SELECT folder, (bytes_before // 134217728)::BIGINT AS batch, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes, sum(num_rows)::BIGINT AS n_rows,
       min(object_key) AS first_key, max(object_key) AS last_key
FROM placed
GROUP BY 1, 2
HAVING count(*) >= 2
