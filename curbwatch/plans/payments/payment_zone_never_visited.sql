-- uses: payment_rows, geo_rows, inside_zones
SELECT payment_id, driver_id, paid_at, zone_id,
    max(seen_at) FILTER (seen_at <= paid_at) AS last_seen_at, last_seen_at IS NULL AS never_there
FROM (
    SELECT payment_id, driver_id, event_time AS paid_at, zone_id
    FROM payment_rows
    JOIN inside_zones USING (lat, lon)
    WHERE payment_id IS NOT NULL AND driver_id IS NOT NULL AND event_time IS NOT NULL
)
LEFT JOIN (
    SELECT driver_id, zone_id, event_time AS seen_at FROM geo_rows JOIN inside_zones USING (lat, lon)
) USING (driver_id, zone_id)
GROUP BY payment_id, driver_id, paid_at, zone_id
