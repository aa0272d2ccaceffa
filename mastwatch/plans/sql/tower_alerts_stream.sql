SELECT message_id, tower_id, operator, lat, lon, area, ts, signal_strength, latency_ms, connected_users,
    call_drop_rate, alert_type
FROM valid_messages
WHERE alert_type IS NOT NULL
