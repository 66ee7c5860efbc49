-- uses: geo_rows, decoded_messages
SELECT event_id, kafka_ts,
    count(*) FILTER (side = 'topic') AS topic_rows, count(*) FILTER (side = 'archive') AS archive_rows,
    CASE WHEN archive_rows = topic_rows THEN 'match' WHEN archive_rows < topic_rows THEN 'missing' ELSE 'excess' END
        AS verdict
FROM (
    SELECT 'topic' AS side, event_id, msg_timestamp AS kafka_ts FROM decoded_messages WHERE feed = 'geo'
    UNION ALL SELECT 'archive', event_id, kafka_ts FROM geo_rows
)
WHERE kafka_ts BETWEEN (SELECT min(msg_timestamp) FROM decoded_messages WHERE feed = 'geo')
    AND (SELECT max(kafka_ts) FROM geo_rows)
GROUP BY event_id, kafka_ts
