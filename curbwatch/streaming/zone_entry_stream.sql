-- uses: decoded_messages, inside_zones
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT trip_id, zone_id, msg_timestamp AS warned_at, hazard, event_id AS source_event_id, user_id, driver_id, lat, lon,
        point_no
    FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY msg_timestamp, msg_partition, msg_offset) AS point_no
        FROM decoded_messages
        WHERE feed = 'geo' AND timely AND located AND trip_id IS NOT NULL
    )
    JOIN inside_zones USING (lat, lon)
    WINDOW visit AS (PARTITION BY trip_id, zone_id ORDER BY point_no)
    QUALIFY (lag(point_no) OVER visit = point_no - 1
        AND msg_timestamp <= lag(msg_timestamp) OVER visit + INTERVAL 6 HOURS) IS NOT TRUE
), warnings AS (
    SELECT trip_id, zone_id, min(point_no) AS point_no, min(warned_at) AS last_at FROM entries GROUP BY trip_id, zone_id
    UNION ALL
    SELECT trip_id, zone_id, min(entries.point_no), min(warned_at)
    FROM entries JOIN warnings USING (trip_id, zone_id)
    WHERE warned_at >= last_at + INTERVAL 1 HOUR
    GROUP BY trip_id, zone_id
)
SELECT entries.* EXCLUDE (point_no) FROM entries SEMI JOIN warnings USING (trip_id, zone_id, point_no)
