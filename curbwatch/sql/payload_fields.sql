-- uses: payload_objects
-- One row per message and top-level field name. Of a repeated name the last counts.
SELECT feed, msg_partition, msg_offset, field.key AS name, field.value ->> '$' AS text,
    CASE field.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'DOUBLE' THEN 'number'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        ELSE lower(field.type)
    END AS json_type,
    CASE WHEN json_type = 'number' OR text IN ('NaN', 'Infinity', '-Infinity') THEN text::DOUBLE END AS number
FROM payload_objects, json_each(object) AS field
QUALIFY row_number() OVER (PARTITION BY feed, msg_partition, msg_offset, field.key ORDER BY field.id DESC) = 1
