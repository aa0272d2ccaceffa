SELECT m.firmware, count(DISTINCT m.tower_id) AS towers, count(*) AS messages,
    count(*) FILTER (NOT m.valid) / count(*) AS rejected_share,
    count(v.alert_type) / nullif(count(v.message_id), 0) AS alert_share,
    avg(v.latency_ms) AS avg_latency_ms, avg(v.backhaul_mbps) AS avg_backhaul_mbps,
    min(m.received_at) AS first_seen
FROM decoded_messages m
LEFT JOIN valid_messages v ON v.message_id = m.message_id
WHERE NOT m.malformed
GROUP BY m.firmware
