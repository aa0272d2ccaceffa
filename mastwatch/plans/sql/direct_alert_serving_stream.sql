SELECT message_id, tower_id, operator, area, lat, lon, alert_type, signal_strength, latency_ms, connected_users,
    call_drop_rate
FROM valid_messages
WHERE alert_type IS NOT NULL
UNION ALL BY NAME
SELECT area, operator, alert_type, window_start, affected_towers FROM live_outages
