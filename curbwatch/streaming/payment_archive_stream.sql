-- uses: decoded_messages
SELECT msg_partition, msg_offset, payment_id, timestamp_utc, trip_id, user_id, driver_id, card_id, amount, currency,
    lat, lon, schema_version
FROM decoded_messages
WHERE feed = 'payment'
