SELECT * EXCLUDE (market_trips), rider_trips * driver_trips / market_trips AS expected,
    trips * ln(trips / expected) - trips + expected AS evidence,
    exp(-evidence) * (
        SELECT sum(pairs) FROM (
            SELECT count(DISTINCT user_id) * count(DISTINCT driver_id) AS pairs
            FROM payment_history
            WHERE trip_id != '' AND user_id != '' AND driver_id != '' AND currency != ''
            GROUP BY currency
        )
    ) AS by_chance
FROM (
    SELECT currency, user_id, driver_id, count(DISTINCT trip_id) AS trips,
        sum(trips) OVER (PARTITION BY currency, user_id)::BIGINT AS rider_trips,
        sum(trips) OVER (PARTITION BY currency, driver_id)::BIGINT AS driver_trips,
        sum(trips) OVER (PARTITION BY currency) AS market_trips
    FROM payment_history
    WHERE trip_id != '' AND user_id != '' AND driver_id != '' AND currency != ''
    GROUP BY currency, user_id, driver_id
)
WHERE trips >= 2 AND trips * market_trips > rider_trips * driver_trips AND by_chance <= 0.1
