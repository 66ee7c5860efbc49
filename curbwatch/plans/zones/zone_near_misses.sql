-- uses: geo_rows, inside_zones
WITH points AS (
    SELECT DISTINCT trip_id, lat, lon FROM geo_rows WHERE trip_id IS NOT NULL AND located
),
flat AS (
    SELECT trip_id, zone_id,
        (x1 - lon + turn) * 111195 * cos(radians(lat)) AS x, (y1 - lat) * 111195 AS y,
        (x2 - x1) * 111195 * cos(radians(lat)) AS dx, (y2 - y1) * 111195 AS dy,
        greatest(0, least(1, -(x * dx + y * dy) / nullif(dx * dx + dy * dy, 0))) AS along
    FROM (SELECT *, unnest([-360, 0, 360]) AS turn FROM points)
    JOIN (SELECT DISTINCT zone_id, south, north, west, east FROM zone_edges) AS box
        ON lat BETWEEN box.south - 0.002 AND box.north + 0.002
        AND lon - turn BETWEEN box.west - 0.002 / cos(radians(lat)) AND box.east + 0.002 / cos(radians(lat))
    JOIN zone_edges USING (zone_id)
)
SELECT trip_id, zone_id, CASE WHEN closest < 0.001 THEN 0 ELSE closest END AS distance_m
FROM (
    SELECT trip_id, zone_id, min(sqrt(pow(x + along * dx, 2) + pow(y + along * dy, 2))) AS closest
    FROM flat
    GROUP BY ALL
)
ANTI JOIN (SELECT trip_id, zone_id FROM points JOIN inside_zones USING (lat, lon)) USING (trip_id, zone_id)
WHERE closest <= 200
