-- uses: geo_rows
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY alerts DESC, driver_id)::INTEGER AS place,
    driver_id, alerts, points
FROM (
    SELECT event_time::DATE AS event_date, driver_id, count(DISTINCT event_id) AS points,
        count(DISTINCT event_id) FILTER (('0x' || md5('42:' || event_id)[:13])::BIGINT / pow(2, 52) < 0.10) AS alerts
    FROM geo_rows
    WHERE driver_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
WHERE alerts > 0
QUALIFY place <= 10
