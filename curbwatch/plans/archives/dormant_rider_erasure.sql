-- uses: geo_rows, lifecycle_rows, payment_rows
WITH records AS (
    SELECT 'geo' AS feed, event_id AS record_id, timestamp_utc, trip_id, user_id, driver_id, NULL::VARCHAR AS card_id,
        lat, lon, NULL::DOUBLE AS destination_lat, NULL::DOUBLE AS destination_lon, NULL::DOUBLE AS amount, event_time
    FROM geo_rows
    UNION ALL
    SELECT 'lifecycle', event_id, timestamp_utc, trip_id, user_id, driver_id, NULL,
        origin_lat, origin_lon, destination_lat, destination_lon, estimated_price, event_time
    FROM lifecycle_rows
    UNION ALL
    SELECT 'payment', payment_id, timestamp_utc, trip_id, user_id, driver_id, card_id, lat, lon, NULL, NULL, amount, event_time
    FROM payment_rows
), dormant AS (
    SELECT user_id FROM records WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING bool_or(event_time >= '2025-02-27') IS NOT TRUE
), judged AS (
    SELECT * EXCLUDE (event_time), coalesce(user_id IN (FROM dormant)
        OR user_id IS NULL AND trip_id IN (SELECT trip_id FROM records SEMI JOIN dormant USING (user_id)), false) AS is_affected
    FROM records
)
SELECT * EXCLUDE (is_affected) FROM judged WHERE NOT is_affected
UNION ALL
SELECT feed, record_id, timestamp_utc, trip_id, NULL, driver_id, NULL, NULL, NULL, NULL, NULL, amount
FROM judged WHERE is_affected AND feed != 'geo'
