-- uses: status_steps
SELECT trip_id, row_number() OVER runs AS period_no, status, event_time AS valid_from,
    lead(event_time) OVER runs AS valid_to, valid_to IS NULL AS is_current
FROM status_steps
WHERE status IS DISTINCT FROM previous_status
WINDOW runs AS (PARTITION BY trip_id ORDER BY step_no)
