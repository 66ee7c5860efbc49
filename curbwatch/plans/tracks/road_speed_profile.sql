-- uses: track_points
SELECT *, max(mean_speed_mps) FILTER (tracked_s >= 120) OVER (PARTITION BY cell_y, cell_x) AS free_flow_mps,
    1 - least(mean_speed_mps, free_flow_mps) / nullif(free_flow_mps, 0) AS congestion
FROM (
    SELECT floor(lat * 100)::BIGINT AS cell_y, floor(lon * 100)::BIGINT AS cell_x,
        ((hour(event_time) + round(lon / 15) + 24) % 24)::INTEGER AS local_hour,
        count(*) AS legs, round(sum(leg_s), 6) AS tracked_s, sum(leg_m) / sum(leg_s) AS mean_speed_mps
    FROM track_points
    WHERE leg_s > 0 AND leg_s <= 120 AND leg_m <= 55 * leg_s
    GROUP BY ALL
)
