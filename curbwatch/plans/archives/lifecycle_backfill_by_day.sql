-- uses: decoded_messages
SELECT msg_partition, msg_offset, msg_timestamp::DATE AS ingest_date, event_id, trip_id, status, estimated_price,
    origin IS NOT NULL AS has_origin, destination IS NOT NULL AS has_destination, origin_city, destination_city
FROM decoded_messages
WHERE feed = 'lifecycle'
