WITH charges AS (
    SELECT trip_id, payment_id, currency AS charged_in, max(amount) FILTER (isfinite(amount)) AS amount
    FROM payment_history
    WHERE trip_id IS NOT NULL AND payment_id IS NOT NULL
    GROUP BY ALL
),
quotes AS (
    SELECT trip_id, quoted_in, true AS is_completed,
        max(estimated_price) FILTER (isfinite(estimated_price) AND currency = quoted_in) AS estimated_price
    FROM (
        SELECT *, min(currency) OVER (PARTITION BY trip_id) AS quoted_in
        FROM lifecycle_history
        WHERE status = 'COMPLETED' AND trip_id IS NOT NULL
    )
    GROUP BY trip_id, quoted_in
)
SELECT trip_id, quoted_in AS currency, estimated_price, count(DISTINCT payment_id) AS payments,
    sum(amount) FILTER (charged_in = quoted_in) AS paid,
    CASE
        WHEN is_completed IS NULL THEN 'not_completed'
        WHEN payments = 0 THEN 'unpaid'
        WHEN payments > 1 THEN 'multiple'
        WHEN bool_or((charged_in = quoted_in) IS NOT TRUE) THEN 'currency_mismatch'
        ELSE 'ok'
    END AS verdict
FROM quotes FULL JOIN charges USING (trip_id)
GROUP BY trip_id, quoted_in, estimated_price, is_completed
