-- The lifecycle archive with each row's event time, and whether its two places are valid.
SELECT *,
    CASE WHEN regexp_full_match(timestamp_utc, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(timestamp_utc AS TIMESTAMPTZ))) END AS event_time,
    coalesce(abs(origin_lat) <= 90 AND abs(origin_lon) <= 180 AND (origin_lat != 0 OR origin_lon != 0), false) AS origin_located,
    coalesce(abs(destination_lat) <= 90 AND abs(destination_lon) <= 180
        AND (destination_lat != 0 OR destination_lon != 0), false) AS destination_located,
    coalesce(list_position(['REQUESTED', 'ACCEPTED', 'STARTED', 'COMPLETED', 'CANCELLED'], status), 6) AS step_rank
FROM lifecycle_history
