-- uses: geo_rows
SELECT cells_per_degree,
    floor(lat * cells_per_degree)::BIGINT AS cell_y, floor(lon * cells_per_degree)::BIGINT AS cell_x,
    count(*) AS points,
    count(*) FILTER (('0x' || md5('42:' || event_id)[:13])::BIGINT / pow(2, 52) < 0.10) AS alerts,
    count(DISTINCT trip_id) AS trips
FROM (
    SELECT *, unnest([10, 100, 1000]) AS cells_per_degree
    FROM (SELECT DISTINCT event_id, trip_id, lat, lon FROM geo_rows WHERE event_id IS NOT NULL AND located)
)
GROUP BY ALL
