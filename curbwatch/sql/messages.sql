-- The messages of all three topics.
SELECT feed, msg_partition, msg_offset, make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp, msg_key, msg_value
FROM (
    SELECT 'geo' AS feed, * FROM geo_messages
    UNION ALL SELECT 'lifecycle', * FROM lifecycle_messages
    UNION ALL SELECT 'payment', * FROM payment_messages
)
