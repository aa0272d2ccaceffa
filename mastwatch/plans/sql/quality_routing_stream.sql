SELECT message_id,
    CASE
        WHEN malformed THEN 'malformed'
        WHEN valid THEN 'valid'
        WHEN signal_strength NOT BETWEEN -120 AND 0 OR latency_ms <= 0 OR connected_users < 0 THEN 'out_of_range'
        ELSE 'incomplete'
    END AS route,
    tower_id, operator, radio, lat, lon, area, ts, signal_strength, latency_ms, connected_users, call_drop_rate,
    is_peak_hour, is_anomaly
FROM decoded_messages
