-- The latest decided verdict on each payment.
SELECT payment_id, arg_max(is_fraud, review_id) AS is_fraud
FROM payment_reviews
WHERE payment_id IS NOT NULL AND is_fraud IS NOT NULL
GROUP BY payment_id
