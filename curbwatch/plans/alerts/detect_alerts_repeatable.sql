-- uses: geo_rows
SELECT source_event_id, timestamp_utc AS source_timestamp_utc, trip_id, user_id, driver_id, lat, lon, status,
    '1.0' AS schema_version, kafka_ts, risk_score,
    md5('alert:' || coalesce(source_event_id, ''))::UUID::VARCHAR AS event_id,
    kafka_ts::VARCHAR AS alert_timestamp_utc, true AS risk_alert, 'random_zone_risk_10pct' AS reason
FROM (
    SELECT *, event_id AS source_event_id,
        ('0x' || md5('42:' || coalesce(event_id, ''))[:13])::BIGINT / pow(2, 52) AS risk_score
    FROM geo_rows
)
WHERE risk_score < 0.10
