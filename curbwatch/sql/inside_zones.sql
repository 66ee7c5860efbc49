-- uses: geo_rows, lifecycle_rows, payment_rows, decoded_messages, zone_edges
-- Every valid position in the data, paired with each zone that it lies strictly inside.
SELECT lat, lon, zone_id, hazard
FROM (
    SELECT lat, lon FROM geo_rows WHERE located
    UNION SELECT lat, lon FROM payment_rows WHERE located
    UNION SELECT lat, lon FROM decoded_messages WHERE located
    UNION SELECT origin_lat, origin_lon FROM lifecycle_rows WHERE origin_located
    UNION SELECT destination_lat, destination_lon FROM lifecycle_rows WHERE destination_located
)
JOIN (SELECT DISTINCT zone_id, south, north, west, east FROM zone_edges) AS box
    ON lat BETWEEN box.south AND box.north AND lon BETWEEN box.west AND box.east
JOIN zone_edges USING (zone_id)
GROUP BY lat, lon, zone_id, hazard
HAVING bit_xor(((y1 > lat) != (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / nullif(y2 - y1, 0))::INTEGER) = 1
    AND NOT bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
        AND lat BETWEEN least(y1, y2) AND greatest(y1, y2) AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
