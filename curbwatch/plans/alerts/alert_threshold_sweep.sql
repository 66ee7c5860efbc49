WITH scored AS (
    SELECT trip_id, user_id, ('0x' || md5('42:' || coalesce(event_id, ''))[:13])::BIGINT / pow(2, 52) AS score
    FROM geo_history
)
SELECT threshold, count(score) AS alerts, count(DISTINCT trip_id) AS trips, count(DISTINCT user_id) AS riders,
    count(score) / nullif((SELECT count(*) FROM scored), 0) AS alert_share
FROM (SELECT unnest([0, 0.01, 0.05, 0.10, 0.25, 0.5, 1])::DOUBLE AS threshold)
LEFT JOIN scored ON score < threshold
GROUP BY threshold
