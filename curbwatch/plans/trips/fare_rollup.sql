-- uses: trip_events
SELECT (3 - grouping(origin_country) - grouping(origin_city) - grouping(ride_type))::INTEGER AS depth,
    currency, origin_country, origin_city, ride_type, count(*) AS trips,
    sum(estimated_price) AS total_price, avg(estimated_price) AS mean_price, max(estimated_price) AS max_price
FROM (
    SELECT * FROM trip_events
    WHERE status = 'COMPLETED' AND currency IS NOT NULL AND isfinite(estimated_price) AND estimated_price >= 0
    QUALIFY row_number() OVER (
        PARTITION BY trip_id
        ORDER BY event_time DESC, estimated_price DESC, currency,
            origin_country NULLS LAST, origin_city NULLS LAST, ride_type NULLS LAST
    ) = 1
)
GROUP BY currency, ROLLUP (origin_country, origin_city, ride_type)
