-- uses: messages
SELECT feed, msg_partition,
    lag(msg_offset) OVER log + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER log - 1 AS missing_count,
    lag(msg_timestamp) OVER log AS before_ts,
    msg_timestamp AS after_ts
FROM messages
WINDOW log AS (PARTITION BY feed, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
