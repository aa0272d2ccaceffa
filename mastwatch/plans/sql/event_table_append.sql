SELECT tower_id, operator, radio, lat, lon, area, ts, signal_strength, latency_ms,
    connected_users::BIGINT AS connected_users, call_drop_rate, is_peak_hour, is_anomaly
FROM valid_messages
WHERE tower_id IS NOT NULL
