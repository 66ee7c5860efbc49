-- uses: decoded_messages
SELECT point.msg_partition, point.msg_offset, point.event_id, point.trip_id, point.event_time,
    request.event_time AS requested_at, request.ride_type, request.origin_city, request.estimated_price,
    request.currency
FROM (SELECT * FROM decoded_messages WHERE feed = 'geo' AND timely) AS point
LEFT JOIN (SELECT * FROM decoded_messages WHERE feed = 'lifecycle' AND timely AND status = 'REQUESTED') AS request
    ON request.trip_id = point.trip_id
    AND request.event_time BETWEEN point.event_time - INTERVAL 2 HOUR AND point.event_time
QUALIFY row_number() OVER (
    PARTITION BY point.msg_partition, point.msg_offset
    ORDER BY request.event_time, request.msg_timestamp, request.msg_partition, request.msg_offset
) = 1
