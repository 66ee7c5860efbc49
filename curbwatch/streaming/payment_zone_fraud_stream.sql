-- uses: decoded_messages, inside_zones
WITH hits AS (
    SELECT * FROM decoded_messages JOIN inside_zones USING (lat, lon) WHERE timely AND driver_id IS NOT NULL
)
SELECT msg_partition, msg_offset, zone_id, payment_id, trip_id, driver_id, event_time AS paid_at, amount, currency
FROM hits AS payment
WHERE feed = 'payment' AND NOT EXISTS (
    FROM hits AS point
    WHERE point.feed = 'geo' AND point.driver_id = payment.driver_id AND point.zone_id = payment.zone_id
        AND point.event_time BETWEEN payment.event_time - INTERVAL 30 MINUTE AND payment.event_time
)
