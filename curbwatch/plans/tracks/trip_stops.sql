-- uses: long_stops
SELECT trip_id, stopped_at, resumed_at, duration_s, points, lat, lon FROM long_stops
