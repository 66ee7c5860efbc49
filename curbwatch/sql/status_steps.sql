-- uses: trip_events
-- Each trip's distinct steps, with their place and their neighbours.
SELECT *,
    row_number() OVER history AS step_no,
    lag(status) OVER history AS previous_status,
    lag(event_time) OVER history AS previous_time,
    lead(status) OVER history AS next_status
FROM (SELECT DISTINCT trip_id, event_time, step_rank, status FROM trip_events WHERE status IS NOT NULL)
WINDOW history AS (PARTITION BY trip_id ORDER BY event_time, step_rank, status)
