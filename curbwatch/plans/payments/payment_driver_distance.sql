-- uses: payment_rows, geo_rows
SELECT payment.*, seen_at, driver_lat, driver_lon,
    2 * 6371000 * asin(sqrt(pow(sin(radians(driver_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(driver_lat)) * pow(sin(radians(driver_lon - lon) / 2), 2))) AS distance_m
FROM (
    SELECT DISTINCT payment_id, driver_id, event_time AS paid_at, lat, lon
    FROM payment_rows
    WHERE payment_id IS NOT NULL AND driver_id IS NOT NULL AND event_time IS NOT NULL AND located
) AS payment
ASOF LEFT JOIN (
    SELECT driver_id, event_time AS seen_at, lat AS driver_lat, lon AS driver_lon
    FROM geo_rows
    WHERE event_time IS NOT NULL AND located
    QUALIFY row_number() OVER (PARTITION BY driver_id, event_time ORDER BY lat, lon) = 1
) AS seen ON seen.driver_id = payment.driver_id AND paid_at >= seen_at
