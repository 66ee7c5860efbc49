-- uses: lifecycle_rows
SELECT *, trips / sum(trips) OVER (PARTITION BY origin_y, origin_x) AS origin_share
FROM (
    SELECT floor(origin_lat * 100)::BIGINT AS origin_y, floor(origin_lon * 100)::BIGINT AS origin_x,
        floor(destination_lat * 100)::BIGINT AS destination_y, floor(destination_lon * 100)::BIGINT AS destination_x,
        count(DISTINCT trip_id) AS trips, count(DISTINCT user_id) AS riders
    FROM lifecycle_rows
    WHERE status = 'REQUESTED' AND trip_id IS NOT NULL AND origin_located AND destination_located
    GROUP BY ALL
)
