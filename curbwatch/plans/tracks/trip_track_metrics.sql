-- uses: track_points
SELECT trip_id, points, first_at, last_at, legs, distance_m, tracked_s,
    distance_m / nullif(tracked_s, 0) AS mean_speed_mps,
    2 * 6371000 * asin(sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
        + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))) AS straight_m
FROM (
    SELECT trip_id, count(*) AS points, min(event_time) AS first_at, max(event_time) AS last_at,
        count(*) FILTER (counts) AS legs,
        coalesce(sum(leg_m) FILTER (counts), 0) AS distance_m, coalesce(sum(leg_s) FILTER (counts), 0) AS tracked_s,
        arg_min(lat, point_no) AS lat1, arg_min(lon, point_no) AS lon1,
        arg_max(lat, point_no) AS lat2, arg_max(lon, point_no) AS lon2
    FROM (SELECT *, leg_s <= 600 AND leg_m / nullif(leg_s, 0) <= 55 AS counts FROM track_points)
    GROUP BY trip_id
)
