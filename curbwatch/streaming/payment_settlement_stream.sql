-- uses: decoded_messages
SELECT trip_id,
    min(coalesce(event_time, msg_timestamp)) FILTER (feed = 'lifecycle') AS completed_at,
    min(coalesce(event_time, msg_timestamp)) FILTER (feed = 'payment') AS first_paid_at,
    CASE
        WHEN first_paid_at IS NULL THEN 'unpaid'
        WHEN completed_at IS NULL THEN 'not_completed'
        WHEN count(DISTINCT payment_id) FILTER (feed = 'payment') > 1 THEN 'multiple'
        ELSE 'ok'
    END AS verdict
FROM decoded_messages
WHERE trip_id IS NOT NULL AND (feed = 'lifecycle' AND status = 'COMPLETED' OR feed = 'payment' AND payment_id IS NOT NULL)
GROUP BY trip_id
