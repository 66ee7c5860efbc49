-- uses: decoded_messages
SELECT msg_partition, allowance_s, count(*) AS messages, count(*) FILTER (delay_s > allowance_s) AS late_messages
FROM (
    SELECT msg_partition, unnest([0, 10, 60, 600, 3600]) AS allowance_s,
        (max(epoch_us(event_time)) OVER earlier - epoch_us(event_time)) / 1e6 AS delay_s
    FROM decoded_messages
    WHERE feed = 'geo' AND event_time <= msg_timestamp + INTERVAL 1 HOUR
    WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY ALL
