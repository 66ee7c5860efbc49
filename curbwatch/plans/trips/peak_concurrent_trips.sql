-- uses: trip_events
WITH rides AS (
    SELECT
        first({'country': origin_country, 'city': origin_city}
            ORDER BY event_time, origin_country NULLS LAST, origin_city NULLS LAST
        ) FILTER (status = 'STARTED') AS place,
        min(event_time) FILTER (status = 'STARTED') AS begins_at,
        min(event_time) FILTER (status = 'COMPLETED') AS ends_at
    FROM trip_events
    GROUP BY trip_id
    HAVING ends_at > begins_at AND ends_at <= begins_at + INTERVAL 24 HOUR
),
hourly AS (
    SELECT *, unnest(range(date_trunc('hour', begins_at), ends_at, INTERVAL 1 HOUR)) AS hour_start FROM rides
),
loads AS (
    SELECT place, hour_start, instant, count(*) AS rides,
        count(*) FILTER (begins_at <= instant AND instant < ends_at) AS under_way
    FROM (SELECT DISTINCT place, hour_start, greatest(begins_at, hour_start) AS instant FROM hourly)
    JOIN hourly USING (place, hour_start)
    GROUP BY ALL
)
SELECT place.country AS origin_country, place.city AS origin_city, hour_start, rides,
    under_way AS peak_rides, instant AS peak_at
FROM loads
QUALIFY row_number() OVER (PARTITION BY place, hour_start ORDER BY under_way DESC, instant) = 1
