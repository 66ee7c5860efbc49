-- uses: trip_summaries
SELECT * EXCLUDE (unclear_jobs), sum(working_minutes) OVER (
    PARTITION BY driver_id ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING
)::BIGINT AS working_minutes_24h, unclear_jobs
FROM (
    SELECT driver_id, date_trunc('hour', tick) AS hour_start,
        (count(DISTINCT tick) FILTER (is_possible))::INTEGER AS working_minutes,
        (count(DISTINCT tick) FILTER (is_possible AND tick >= date_trunc('minute', started_at)))::INTEGER AS riding_minutes,
        count(DISTINCT trip_id) FILTER (NOT is_possible) AS unclear_jobs
    FROM (
        SELECT *, least(accepted_at, started_at) AS began, least(completed_at, cancelled_at) AS ended,
            ended BETWEEN began AND began + INTERVAL 30 DAYS AS is_possible
        FROM trip_summaries
    ), unnest(if(is_possible, generate_series(date_trunc('minute', began), ended, INTERVAL 1 MINUTE), [began, ended]))
        AS minutes(tick)
    WHERE driver_id IS NOT NULL AND is_possible IS NOT NULL
    GROUP BY ALL
)
