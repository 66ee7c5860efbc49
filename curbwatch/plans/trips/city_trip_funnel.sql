-- uses: trip_events
SELECT event_time::DATE AS request_date, origin_country, origin_city,
    count(*) AS requested,
    count(*) FILTER (list_has_all(statuses, ['ACCEPTED'])) AS accepted,
    count(*) FILTER (list_has_all(statuses, ['ACCEPTED', 'STARTED'])) AS started,
    count(*) FILTER (list_has_all(statuses, ['ACCEPTED', 'STARTED', 'COMPLETED'])) AS completed,
    count(*) FILTER (list_contains(statuses, 'CANCELLED') AND NOT list_contains(statuses, 'COMPLETED')) AS cancelled,
    completed / requested AS completion_rate
FROM (
    SELECT * FROM trip_events
    WHERE status = 'REQUESTED'
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY event_time, origin_country NULLS LAST, origin_city NULLS LAST
    ) = 1
)
JOIN (SELECT trip_id, list_distinct(list(status)) AS statuses FROM trip_events GROUP BY trip_id) USING (trip_id)
GROUP BY request_date, origin_country, origin_city
