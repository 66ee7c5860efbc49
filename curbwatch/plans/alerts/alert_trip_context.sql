-- uses: geo_rows, trip_events
SELECT alert.*, step.status AS trip_status, step.event_time AS status_at, step.ride_type, step.origin_city
FROM (
    SELECT DISTINCT event_id AS source_event_id, trip_id, event_time
    FROM geo_rows
    WHERE event_time IS NOT NULL AND ('0x' || md5('42:' || event_id)[:13])::BIGINT / pow(2, 52) < 0.10
) AS alert
LEFT JOIN (SELECT * FROM trip_events WHERE status IS NOT NULL) AS step
    ON step.trip_id = alert.trip_id AND step.event_time <= alert.event_time
QUALIFY row_number() OVER (
    PARTITION BY alert.source_event_id, alert.trip_id, alert.event_time
    ORDER BY step.event_time DESC, step_rank DESC, step.status DESC, ride_type NULLS LAST, origin_city NULLS LAST
) = 1
