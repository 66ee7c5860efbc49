-- uses: messages
-- Each message with the JSON object, nested up to three deep, that its payload begins with; else null.
SELECT * EXCLUDE (candidate), CASE WHEN json_valid(candidate) THEN candidate END AS object
FROM (
    SELECT *, regexp_extract(
        decode(msg_value, 'replace'),
        replace('^\s*\{(?:FLAT|\{(?:FLAT|\{(?:FLAT)*\})*\})*\}', 'FLAT', '"(?:[^"\\]|\\.)*"|[^{}"]')
    ) AS candidate
    FROM messages
)
