-- uses: track_points, inside_zones
WITH meetings AS (
    SELECT leg.*, zone_id,
        nullif((next_lon - lon) * (y2 - y1) - (next_lat - lat) * (x2 - x1), 0) AS turn,
        ((x1 - lon) * (y2 - y1) - (y1 - lat) * (x2 - x1)) / turn AS along_leg,
        ((x1 - lon) * (next_lat - lat) - (y1 - lat) * (next_lon - lon)) / turn AS along_edge,
        sqrt(pow(next_lon - lon, 2) + pow(next_lat - lat, 2)) AS leg_length,
        sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2)) AS edge_length
    FROM track_points AS leg
    JOIN (SELECT DISTINCT zone_id, south, north, west, east FROM zone_edges) AS box
        ON greatest(lat, next_lat) >= box.south AND least(lat, next_lat) <= box.north
        AND greatest(lon, next_lon) >= box.west AND least(lon, next_lon) <= box.east
    JOIN zone_edges USING (zone_id)
    WHERE leg_s <= 120 AND abs(next_lat - lat) <= 0.05 AND abs(next_lon - lon) <= 0.05
)
SELECT DISTINCT trip_id, point_no, zone_id, event_time AS from_time, next_time AS to_time
FROM meetings
ANTI JOIN inside_zones USING (zone_id, lat, lon)
ANTI JOIN (SELECT zone_id, lat AS next_lat, lon AS next_lon FROM inside_zones) USING (zone_id, next_lat, next_lon)
WHERE least(along_leg, 1 - along_leg) * leg_length > 1e-9 AND least(along_edge, 1 - along_edge) * edge_length > 1e-9
