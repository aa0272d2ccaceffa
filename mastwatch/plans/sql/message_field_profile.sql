WITH fields AS (
    SELECT m.received_at, f.key AS field_name,
        CASE
            WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN f.type = 'VARCHAR' THEN 'string'
            ELSE lower(f.type)
        END AS json_type
    FROM decoded_messages m, json_each(m.doc) f
    QUALIFY row_number() OVER (PARTITION BY m.message_id, f.key ORDER BY f.id DESC) = 1
)
SELECT field_name, json_type, count(*) AS messages,
    count(*) / (SELECT count(doc) FROM decoded_messages) AS message_share,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields
GROUP BY field_name, json_type
