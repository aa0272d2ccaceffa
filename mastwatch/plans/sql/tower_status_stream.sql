SELECT tower_id, reading_id, operator, area, event_time, signal_strength, latency_ms, connected_users,
    call_drop_rate, coalesce(alert_type, 'OK') AS status,
    max(event_time) FILTER (alerting) OVER (PARTITION BY tower_id) AS last_alert_at
FROM valid_readings
WHERE tower_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY event_time DESC, reading_id DESC) = 1
