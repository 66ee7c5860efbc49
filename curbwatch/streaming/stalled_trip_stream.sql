-- uses: decoded_messages
SELECT trip_id, requested_at, deadline, count(*) FILTER (status = 'STARTED' AND event_time <= deadline) > 0 AS was_started
FROM (
    SELECT trip_id, status, event_time,
        min(event_time) FILTER (status = 'REQUESTED') OVER (PARTITION BY trip_id) AS requested_at,
        requested_at + INTERVAL 2 HOUR AS deadline
    FROM decoded_messages
    WHERE feed = 'lifecycle' AND timely AND trip_id IS NOT NULL
)
WHERE deadline < (SELECT max(msg_timestamp) FROM decoded_messages WHERE feed = 'lifecycle')
GROUP BY trip_id, requested_at, deadline
HAVING count(*) FILTER (status IN ('COMPLETED', 'CANCELLED') AND event_time <= deadline) = 0
