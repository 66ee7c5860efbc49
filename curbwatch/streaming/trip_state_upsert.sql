-- uses: decoded_messages
SELECT trip_id, arg_max(status, standing) AS status, max(event_time) AS updated_at, min(event_time) AS first_seen_at,
    arg_max(driver_id, standing) FILTER (driver_id IS NOT NULL) AS driver_id,
    arg_max(estimated_price, standing) FILTER (estimated_price IS NOT NULL) AS estimated_price
FROM (
    SELECT *, row_number() OVER (ORDER BY event_time, msg_timestamp, msg_partition, msg_offset) AS standing
    FROM decoded_messages
    WHERE feed = 'lifecycle' AND trip_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY trip_id
