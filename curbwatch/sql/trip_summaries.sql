-- uses: trip_events
-- One row per trip, with its people, milestones, durations and outcome.
SELECT trip_id,
    first(user_id ORDER BY event_time DESC, user_id) FILTER (user_id IS NOT NULL) AS user_id,
    first(driver_id ORDER BY event_time DESC, driver_id) FILTER (driver_id IS NOT NULL) AS driver_id,
    min(event_time) FILTER (status = 'REQUESTED') AS requested_at,
    min(event_time) FILTER (status = 'ACCEPTED') AS accepted_at,
    min(event_time) FILTER (status = 'STARTED') AS started_at,
    min(event_time) FILTER (status = 'COMPLETED') AS completed_at,
    min(event_time) FILTER (status = 'CANCELLED') AS cancelled_at,
    CASE WHEN started_at >= requested_at THEN (epoch_us(started_at) - epoch_us(requested_at)) / 1e6 END AS wait_s,
    CASE WHEN completed_at >= started_at THEN (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 END AS ride_s,
    CASE WHEN completed_at IS NOT NULL THEN 'completed' WHEN cancelled_at IS NOT NULL THEN 'cancelled' ELSE 'open' END
        AS outcome
FROM trip_events
GROUP BY trip_id
