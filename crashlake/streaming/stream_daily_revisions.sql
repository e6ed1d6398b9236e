-- uses: usable_revisions
SELECT make_timestamp(epoch_us(revised_at))::DATE AS revised_day, count(*) FILTER (change_kind = 'upsert') AS n_upserts,
       count(*) FILTER (change_kind = 'delete') AS n_deletes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 3600000000) AS n_late
FROM usable_revisions
GROUP BY 1
