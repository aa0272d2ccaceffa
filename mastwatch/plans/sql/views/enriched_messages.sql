SELECT m.message_id, m.tower_id, m.operator, m.lat, m.lon, m.area, m.ts, m.signal_strength, m.latency_ms,
    m.connected_users, m.call_drop_rate, m.alert_type, w.temperature, w.wind_speed, w.rain, w.cloud_cover,
    coalesce(w.weather_impact, 'LOW') AS weather_impact,
    CASE w.weather_impact
        WHEN 'HIGH' THEN 'Weather is the main cause of the issue'
        WHEN 'MEDIUM' THEN 'Weather may be a partial cause'
        ELSE 'Technical issue — not weather related'
    END AS conclusion
FROM valid_messages m
LEFT JOIN decoded_responses w ON w.lat = m.lat AND w.lon = m.lon AND w.fetched_at <= m.received_at
WHERE m.alert_type IS NOT NULL AND m.lat <> 0 AND m.lon <> 0
QUALIFY row_number() OVER (PARTITION BY m.message_id ORDER BY w.fetched_at DESC, w.response_id DESC) = 1
