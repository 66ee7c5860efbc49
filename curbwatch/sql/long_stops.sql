-- uses: track_points
-- Each trip's stops of two minutes or more.
SELECT trip_id, min(event_time) AS stopped_at, max(next_time) AS resumed_at,
    (epoch_us(resumed_at) - epoch_us(stopped_at)) / 1e6 AS duration_s, count(*) + 1 AS points,
    arg_min(lat, point_no) AS lat, arg_min(lon, point_no) AS lon
FROM (
    SELECT *, point_no - row_number() OVER (PARTITION BY trip_id ORDER BY point_no) AS run
    FROM track_points
    WHERE leg_s <= 120 AND (leg_m <= 15 OR leg_m <= leg_s)
)
GROUP BY trip_id, run
HAVING duration_s >= 120
