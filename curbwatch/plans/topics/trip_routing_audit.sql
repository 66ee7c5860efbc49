-- uses: decoded_messages
SELECT trip_id, count(*) AS messages,
    count(*) FILTER (msg_key IS NULL) AS null_keys,
    count(*) FILTER (msg_key != encode(trip_id)) AS wrong_keys,
    count(DISTINCT msg_partition) AS partition_count
FROM decoded_messages
WHERE trip_id IS NOT NULL
GROUP BY trip_id
HAVING null_keys > 0 OR wrong_keys > 0 OR partition_count > 1
