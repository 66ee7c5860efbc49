-- uses: lifecycle_rows, inside_zones
WITH places AS (
    SELECT trip_id, user_id, unnest(['pickup', 'dropoff']) AS kind,
        unnest([origin_lat, destination_lat]) AS lat, unnest([origin_lon, destination_lon]) AS lon
    FROM lifecycle_rows
    WHERE status = 'REQUESTED' AND trip_id IS NOT NULL
)
SELECT zone_id, zone_name, zone_id IN (SELECT zone_id FROM zone_edges) AS usable,
    count(DISTINCT trip_id) FILTER (kind = 'pickup') AS pickups,
    count(DISTINCT trip_id) FILTER (kind = 'dropoff') AS dropoffs,
    count(DISTINCT user_id) AS riders
FROM danger_zones
LEFT JOIN (SELECT * FROM places JOIN inside_zones USING (lat, lon)) USING (zone_id)
GROUP BY zone_id, zone_name
