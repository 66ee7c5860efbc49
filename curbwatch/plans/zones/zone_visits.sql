-- uses: track_points, inside_zones
SELECT trip_id, zone_id, row_number() OVER (PARTITION BY trip_id, zone_id ORDER BY run) AS visit_no,
    min(event_time) AS entered_at, max(event_time) AS last_inside_at, arg_max_null(next_time, point_no) AS left_at,
    (epoch_us(last_inside_at) - epoch_us(entered_at)) / 1e6 AS dwell_s, count(*) AS points
FROM (
    SELECT *, point_no - row_number() OVER (PARTITION BY trip_id, zone_id ORDER BY point_no) AS run
    FROM track_points
    JOIN inside_zones USING (lat, lon)
)
GROUP BY trip_id, zone_id, run
