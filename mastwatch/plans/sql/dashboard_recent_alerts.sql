SELECT (row_number() OVER (ORDER BY received_at DESC, reading_id DESC))::INTEGER AS list_position,
    reading_id, received_at, tower_id, operator, area, alert_type, signal_strength, latency_ms, connected_users,
    call_drop_rate
FROM (SELECT DISTINCT * FROM valid_readings WHERE alerting)
QUALIFY list_position <= 500
