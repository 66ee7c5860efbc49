-- uses: payment_rows
SELECT card_id, payment_id, event_time AS paid_at, lag(payment_id) OVER card AS previous_payment_id,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER card)) / 1e6 AS gap_s,
    2 * 6371000 * asin(sqrt(pow(sin(radians(lat - lag(lat) OVER card) / 2), 2) + cos(radians(lat))
        * cos(radians(lag(lat) OVER card)) * pow(sin(radians(lon - lag(lon) OVER card) / 2), 2))) AS distance_m,
    user_id = lag(user_id) OVER card AS same_rider
FROM (
    SELECT DISTINCT card_id, event_time, lat, lon, payment_id, user_id
    FROM payment_rows
    WHERE card_id != '' AND payment_id IS NOT NULL AND event_time IS NOT NULL AND located
)
WINDOW card AS (PARTITION BY card_id ORDER BY event_time, lat, lon, payment_id, user_id NULLS FIRST)
QUALIFY distance_m > 50000 AND distance_m > 250 * gap_s
