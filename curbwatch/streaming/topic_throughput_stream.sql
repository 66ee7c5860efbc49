-- uses: messages
SELECT feed, msg_partition, time_bucket(INTERVAL 5 MINUTE, msg_timestamp) AS window_start, count(*) AS messages,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes,
    max(coalesce(octet_length(msg_value), 0)) AS max_payload_bytes,
    max(msg_offset) AS last_offset
FROM messages
GROUP BY ALL
