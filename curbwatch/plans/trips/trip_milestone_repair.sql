-- uses: geo_rows, trip_summaries
SELECT trip_id, coalesce(start, if(first_seen > ending, NULL, first_seen)) AS started_at,
    CASE WHEN start IS NOT NULL THEN 'lifecycle' WHEN started_at IS NOT NULL THEN 'gps' END AS start_source,
    coalesce(ending, if(last_seen < start OR NOT is_quiet, NULL, last_seen)) AS ended_at,
    CASE WHEN ending IS NOT NULL THEN 'lifecycle' WHEN ended_at IS NOT NULL THEN 'gps' END AS end_source
FROM (
    SELECT trip_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
        max(event_time) + INTERVAL 30 MINUTES <= (SELECT max(kafka_ts) FROM geo_rows) AS is_quiet
    FROM geo_rows
    WHERE status = 'PROGRESS' AND trip_id IS NOT NULL AND abs(epoch_us(event_time) - epoch_us(kafka_ts)) <= 3600000000
    GROUP BY trip_id
)
LEFT JOIN (
    SELECT trip_id, started_at AS start, least(completed_at, cancelled_at) AS ending FROM trip_summaries
) USING (trip_id)
WHERE start IS NULL OR ending IS NULL
