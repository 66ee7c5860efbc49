-- uses: decoded_messages
SELECT driver_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(DISTINCT event_id) AS points, count(DISTINCT trip_id) AS trips
FROM (
    SELECT *, count(*) FILTER (follows_break) OVER (PARTITION BY driver_id ORDER BY event_time) AS session_no
    FROM (
        SELECT driver_id, event_time, event_id, trip_id,
            event_time >= lag(event_time) OVER (PARTITION BY driver_id ORDER BY event_time) + INTERVAL 30 MINUTE
                AS follows_break
        FROM decoded_messages
        WHERE feed = 'geo' AND timely AND driver_id IS NOT NULL
    )
)
GROUP BY driver_id, session_no
