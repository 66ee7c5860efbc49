-- uses: inside_zones
SELECT ingest_date, count(*) AS points, count(*) FILTER (is_alert) AS alerts,
    count(*) FILTER (is_inside) AS points_in_zones, count(*) FILTER (is_alert AND is_inside) AS alerts_in_zones,
    alerts_in_zones / nullif(alerts, 0) AS "precision", alerts_in_zones / nullif(points_in_zones, 0) AS recall,
    "precision" / nullif(points_in_zones / points, 0) AS lift
FROM (
    SELECT kafka_ts::DATE AS ingest_date, bool_or(zone_id IS NOT NULL) AS is_inside,
        ('0x' || left(md5('42:' || event_id), 13))::BIGINT / 2 ** 52 < 0.10 AS is_alert
    FROM geo_rows
    LEFT JOIN inside_zones USING (lat, lon)
    WHERE event_id IS NOT NULL AND located
    GROUP BY ingest_date, event_id
)
GROUP BY ingest_date
