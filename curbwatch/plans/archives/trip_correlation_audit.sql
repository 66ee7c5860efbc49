WITH gps AS (
    SELECT trip_id, count(*) AS n, list_distinct(list(user_id)) AS users, list_distinct(list(driver_id)) AS drivers
    FROM geo_history WHERE trip_id IS NOT NULL GROUP BY trip_id
),
steps AS (
    SELECT trip_id, count(*) AS n, list_distinct(list(user_id)) AS users, list_distinct(list(driver_id)) AS drivers
    FROM lifecycle_history WHERE trip_id IS NOT NULL GROUP BY trip_id
)
SELECT trip_id, coalesce(gps.n, 0) AS geo_rows, coalesce(steps.n, 0) AS lifecycle_rows,
    coalesce(len(gps.users), 0) - coalesce(len(list_intersect(gps.users, steps.users)), 0) AS unknown_users,
    coalesce(len(gps.drivers), 0) - coalesce(len(list_intersect(gps.drivers, steps.drivers)), 0) AS unknown_drivers,
    CASE
        WHEN lifecycle_rows = 0 THEN 'no_lifecycle'
        WHEN geo_rows = 0 THEN 'no_gps'
        WHEN unknown_users > 0 OR unknown_drivers > 0 THEN 'mismatch'
        ELSE 'ok'
    END AS verdict
FROM gps FULL JOIN steps USING (trip_id)
