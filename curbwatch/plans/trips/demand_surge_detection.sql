-- uses: trip_events
WITH demand AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, event_time) AS window_start,
        floor(origin_lat * 100)::BIGINT AS cell_y, floor(origin_lon * 100)::BIGINT AS cell_x,
        count(DISTINCT trip_id) AS requests
    FROM trip_events
    WHERE status = 'REQUESTED' AND origin_located
    GROUP BY ALL
)
SELECT *, requests * ln(requests / expected) - requests + expected AS evidence
FROM (
    SELECT now.window_start, now.cell_y, now.cell_x, now.requests, greatest(
        sum(past.requests) FILTER (past.window_start >= now.window_start - INTERVAL 1 HOUR) / 4,
        sum(past.requests) FILTER (past.window_start >= now.window_start - INTERVAL 24 HOURS) / 96,
        0.1
    ) AS expected
    FROM demand AS now
    LEFT JOIN demand AS past
        ON past.cell_y = now.cell_y AND past.cell_x = now.cell_x AND past.window_start < now.window_start
    GROUP BY now.window_start, now.cell_y, now.cell_x, now.requests
)
WHERE requests >= 3 * expected AND evidence >= 6
