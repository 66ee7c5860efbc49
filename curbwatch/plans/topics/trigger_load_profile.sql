-- uses: messages
SELECT feed, ingest_date, count(*) AS batches,
    quantile_cont(size, 0.5) AS p50_messages, quantile_cont(size, 0.99) AS p99_messages, max(size) AS max_messages,
    max(largest_share)::BIGINT AS max_partition_messages, max(bytes)::BIGINT AS max_bytes
FROM (
    SELECT feed, msg_timestamp::DATE AS ingest_date, count(*) AS size,
        list_max(map_values(histogram(msg_partition))) AS largest_share,
        coalesce(sum(octet_length(msg_value)), 0) AS bytes
    FROM messages
    GROUP BY feed, ingest_date, epoch_us(msg_timestamp) // 10000000
)
GROUP BY feed, ingest_date
