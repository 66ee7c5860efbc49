-- uses: status_steps
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT trip_id) AS trips, median(gap_s) AS median_s
FROM (
    SELECT trip_id, previous_status AS from_status, status AS to_status,
        (epoch_us(event_time) - epoch_us(previous_time)) / 1e6 AS gap_s
    FROM status_steps
    UNION ALL SELECT trip_id, status, NULL, NULL FROM status_steps WHERE next_status IS NULL
)
GROUP BY ALL
