-- uses: payload_objects, payload_fields
-- Every message with the fields of all three payload schemas, its event time, and whether that is timely.
SELECT *,
    CASE WHEN regexp_full_match(timestamp_utc, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(timestamp_utc AS TIMESTAMPTZ))) END AS event_time,
    coalesce(abs(epoch_us(event_time) - epoch_us(msg_timestamp)) <= 3600000000, false) AS timely,
    coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0), false) AS located,
    coalesce(abs(origin_lat) <= 90 AND abs(origin_lon) <= 180 AND (origin_lat != 0 OR origin_lon != 0), false) AS origin_located
FROM (
    SELECT payload_objects.*, fields.* EXCLUDE (feed, msg_partition, msg_offset),
        try_cast(regexp_replace((origin -> 'lat')::VARCHAR, '"(NaN|-?Infinity)"', '\1') AS DOUBLE) AS origin_lat,
        try_cast(regexp_replace((origin -> 'lon')::VARCHAR, '"(NaN|-?Infinity)"', '\1') AS DOUBLE) AS origin_lon,
        origin ->> 'city' AS origin_city,
        origin ->> 'country' AS origin_country,
        try_cast(regexp_replace((destination -> 'lat')::VARCHAR, '"(NaN|-?Infinity)"', '\1') AS DOUBLE) AS destination_lat,
        try_cast(regexp_replace((destination -> 'lon')::VARCHAR, '"(NaN|-?Infinity)"', '\1') AS DOUBLE) AS destination_lon,
        destination ->> 'city' AS destination_city,
        destination ->> 'country' AS destination_country
    FROM payload_objects
    LEFT JOIN (
        SELECT feed, msg_partition, msg_offset,
            max(text) FILTER (name = 'event_id') AS event_id,
            max(text) FILTER (name = 'payment_id') AS payment_id,
            max(text) FILTER (name = 'event_type') AS event_type,
            max(text) FILTER (name = 'timestamp_utc') AS timestamp_utc,
            max(text) FILTER (name = 'trip_id') AS trip_id,
            max(text) FILTER (name = 'user_id') AS user_id,
            max(text) FILTER (name = 'driver_id') AS driver_id,
            max(text) FILTER (name = 'card_id') AS card_id,
            max(text) FILTER (name = 'ride_type') AS ride_type,
            max(text) FILTER (name = 'status') AS status,
            max(text) FILTER (name = 'currency') AS currency,
            max(text) FILTER (name = 'schema_version') AS schema_version,
            max(number) FILTER (name = 'lat') AS lat,
            max(number) FILTER (name = 'lon') AS lon,
            max(number) FILTER (name = 'estimated_price') AS estimated_price,
            max(number) FILTER (name = 'amount') AS amount,
            max(text) FILTER (name = 'origin' AND json_type = 'object') AS origin,
            max(text) FILTER (name = 'destination' AND json_type = 'object') AS destination
        FROM payload_fields
        GROUP BY ALL
    ) AS fields USING (feed, msg_partition, msg_offset)
)
