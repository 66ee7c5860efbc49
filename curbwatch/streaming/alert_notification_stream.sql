-- uses: decoded_messages
WITH RECURSIVE alerts AS (
    SELECT user_id, msg_timestamp, event_id, trip_id, lat, lon,
        row_number() OVER (PARTITION BY user_id ORDER BY msg_timestamp, msg_partition, msg_offset) AS alert_no
    FROM decoded_messages
    WHERE feed = 'geo' AND user_id IS NOT NULL AND ('0x' || md5('42:' || event_id)[:13])::BIGINT / pow(2, 52) < 0.10
),
notified AS (
    SELECT user_id, alert_no, msg_timestamp AS notified_at, 0::BIGINT AS suppressed_before
    FROM alerts
    WHERE alert_no = 1
    UNION ALL
    SELECT later.user_id, min(later.alert_no), min(later.msg_timestamp), min(later.alert_no) - notified.alert_no - 1
    FROM notified
    JOIN alerts AS later ON later.user_id = notified.user_id AND later.msg_timestamp >= notified_at + INTERVAL 10 MINUTE
    GROUP BY later.user_id, notified.alert_no
)
SELECT user_id, notified_at, event_id AS source_event_id, trip_id, lat, lon, suppressed_before
FROM notified
JOIN alerts USING (user_id, alert_no)
