WITH records AS (
    SELECT 'geo' AS feed, * EXCLUDE (kafka_ts) FROM geo_history WHERE event_id IS NOT NULL
    UNION ALL BY NAME SELECT 'lifecycle' AS feed, * FROM lifecycle_history WHERE event_id IS NOT NULL
),
differing AS (
    SELECT feed, event_id, string_agg(name, ',' ORDER BY name) AS names
    FROM (
        SELECT feed, event_id, name
        FROM (SELECT COLUMNS(*)::VARCHAR FROM records)
        UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(* EXCLUDE (feed, event_id))))
        GROUP BY ALL
        HAVING count(DISTINCT [content]) > 1
    )
    GROUP BY ALL
)
SELECT feed, event_id, row_count, versions, coalesce(names, '') AS differing_columns
FROM (SELECT feed, event_id, count(*) AS row_count, count(DISTINCT records) AS versions FROM records GROUP BY ALL)
LEFT JOIN differing USING (feed, event_id)
WHERE row_count > 1
