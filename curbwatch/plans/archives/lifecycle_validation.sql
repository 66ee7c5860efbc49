-- uses: lifecycle_rows
SELECT schema_version, rule_name, count(*) AS rows_checked, count(*) FILTER (passes IS NOT TRUE) AS rows_failed
FROM (
    SELECT schema_version,
        event_id != '' AND trip_id != '' AS missing_id,
        event_time IS NOT NULL AS bad_time,
        origin_located AS bad_origin,
        destination_located AS bad_destination,
        isfinite(estimated_price) AND estimated_price >= 0 AS bad_price,
        regexp_full_match(currency, '[A-Z]{3}') AS bad_currency,
        event_type = 'TRIP_' || status AS type_mismatch
    FROM lifecycle_rows
)
UNPIVOT INCLUDE NULLS (
    passes FOR rule_name IN (missing_id, bad_time, bad_origin, bad_destination, bad_price, bad_currency, type_mismatch)
)
GROUP BY ALL
