-- uses: decoded_messages
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start, count(*) AS points,
    count(*) FILTER (('0x' || md5('42:' || event_id)[:13])::BIGINT / pow(2, 52) < 0.10) AS alerts,
    alerts / points AS alert_share
FROM (SELECT event_id, event_time, unnest([0, 15, 30, 45]) AS earlier FROM decoded_messages WHERE feed = 'geo' AND timely)
GROUP BY window_start
