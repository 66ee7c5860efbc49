-- uses: geo_rows, payment_verdicts, inside_zones
WITH legs AS (
    SELECT *, row_number() OVER track AS point_no,
        (epoch_us(lead(event_time) OVER track) - epoch_us(event_time)) / 1e6 AS leg_s,
        2 * 6371000 * asin(sqrt(pow(sin(radians(lead(lat) OVER track - lat) / 2), 2) + cos(radians(lat))
            * cos(radians(lead(lat) OVER track)) * pow(sin(radians(lead(lon) OVER track - lon) / 2), 2))) AS leg_m
    FROM (
        SELECT DISTINCT trip_id, event_time, lat, lon FROM geo_rows
        WHERE located AND event_time BETWEEN kafka_ts - INTERVAL 30 DAYS AND kafka_ts + INTERVAL 30 DAYS
    )
    WINDOW track AS (PARTITION BY trip_id ORDER BY event_time, lat, lon)
), stops AS (
    SELECT trip_id, arg_min(lat, point_no) AS lat, arg_min(lon, point_no) AS lon
    FROM (
        SELECT *, point_no - row_number() OVER (PARTITION BY trip_id ORDER BY point_no) AS run
        FROM legs WHERE leg_s <= 120 AND (leg_m <= 15 OR leg_m <= leg_s)
    )
    GROUP BY trip_id, run
    HAVING sum(round(leg_s * 1e6)) >= 120e6
)
SELECT zone_id, count(DISTINCT trip_id) AS trips,
    count(DISTINCT trip_id) FILTER (kind != 'traffic') AS incidents,
    count(DISTINCT trip_id) FILTER (kind = 'loss') AS signal_losses,
    count(DISTINCT trip_id) FILTER (kind = 'stop') AS long_stops,
    count(DISTINCT trip_id) FILTER (kind = 'fraud') AS frauds,
    incidents / trips AS incident_rate,
    (incident_rate + 1.96 ** 2 / (2 * trips)
        - 1.96 * sqrt(incident_rate * (1 - incident_rate) / trips + 1.96 ** 2 / (4 * trips ** 2)))
        / (1 + 1.96 ** 2 / trips) AS rate_at_least
FROM (
    SELECT trip_id, lat, lon, 'traffic' AS kind FROM geo_rows
    UNION ALL SELECT trip_id, lat, lon, 'loss' FROM legs WHERE leg_s > 120
    UNION ALL SELECT trip_id, lat, lon, 'stop' FROM stops
    UNION ALL SELECT trip_id, lat, lon, 'fraud' FROM payment_rows JOIN payment_verdicts USING (payment_id) WHERE is_fraud
)
JOIN inside_zones USING (lat, lon)
WHERE trip_id IS NOT NULL
GROUP BY zone_id
