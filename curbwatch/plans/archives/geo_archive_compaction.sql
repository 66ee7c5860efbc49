-- uses: geo_rows
SELECT event_id, timestamp_utc, trip_id, user_id, driver_id, lat, lon, status, schema_version, kafka_ts,
    kafka_ts::DATE AS ingest_date, count(*) AS copies
FROM geo_rows
GROUP BY ALL
