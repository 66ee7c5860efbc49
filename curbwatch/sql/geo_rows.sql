-- The GPS archive with each row's event time, and whether its position is valid.
SELECT * REPLACE (make_timestamp(epoch_us(kafka_ts)) AS kafka_ts),
    CASE WHEN regexp_full_match(timestamp_utc, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(timestamp_utc AS TIMESTAMPTZ))) END AS event_time,
    coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0), false) AS located
FROM geo_history
