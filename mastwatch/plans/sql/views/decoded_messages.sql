WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM tower_messages
), fields AS (
    -- The JSON text of a string keeps its quotes, so only numbers survive the casts.
    SELECT message_id, received_at, payload, doc, doc IS NULL AS malformed,
        CASE WHEN json_type(doc, '$.tower_id') LIKE '%BIGINT' THEN TRY_CAST(doc->>'tower_id' AS BIGINT) END AS tower_id,
        doc->>'operator' AS operator,
        doc->>'radio' AS radio,
        TRY_CAST((doc->'lat')::VARCHAR AS DOUBLE) AS lat,
        TRY_CAST((doc->'lon')::VARCHAR AS DOUBLE) AS lon,
        CASE WHEN json_type(doc, '$.area') LIKE '%BIGINT' THEN TRY_CAST(doc->>'area' AS BIGINT) END AS area,
        coalesce(nullif(doc->>'ts', ''), doc->>'timestamp') AS ts,
        TRY_CAST((doc->'signal_strength')::VARCHAR AS DOUBLE) AS signal_strength,
        TRY_CAST((doc->'latency_ms')::VARCHAR AS DOUBLE) AS latency_ms,
        CASE WHEN json_type(doc, '$.connected_users') LIKE '%BIGINT'
            THEN TRY_CAST(doc->>'connected_users' AS INTEGER) END AS connected_users,
        TRY_CAST((doc->'call_drop_rate')::VARCHAR AS DOUBLE) AS call_drop_rate,
        CASE (doc->'is_peak_hour')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS is_peak_hour,
        CASE (doc->'is_anomaly')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS is_anomaly,
        doc->>'firmware' AS firmware,
        TRY_CAST((doc->'backhaul_mbps')::VARCHAR AS DOUBLE) AS backhaul_mbps
    FROM documents
)
SELECT *,
    coalesce(signal_strength BETWEEN -120 AND 0 AND latency_ms > 0 AND connected_users >= 0, false) AS valid,
    CASE
        WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN TRY_CAST(ts || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(ts AS TIMESTAMPTZ)
    END AS event_time
FROM fields
