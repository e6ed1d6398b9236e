-- uses: crashes
WITH RECURSIVE below(place_id, resolved_country, hops) AS (
    SELECT place_id, place_name, 0 FROM place_names WHERE kind = 'country'
    UNION ALL
    SELECT child.place_id, resolved_country, hops + 1
    FROM below JOIN place_names child ON child.parent_id = below.place_id AND child.kind <> 'country'
), matched AS (
    SELECT lower(place_name) AS name, first(place_id ORDER BY kind <> 'country', place_id) AS place_id
    FROM place_names
    GROUP BY 1
)
SELECT country,
       CASE WHEN place_id IS NULL THEN 'unknown' WHEN hops IS NULL THEN 'no_country' ELSE 'resolved' END AS status,
       resolved_country, hops, count(*) AS n_crashes, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
FROM crashes LEFT JOIN matched ON name = lower(country) LEFT JOIN below USING (place_id)
WHERE country IS NOT NULL
GROUP BY ALL
