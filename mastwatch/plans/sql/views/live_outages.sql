SELECT area, operator,
    time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
    count(DISTINCT tower_id) AS affected_towers,
    avg(signal_strength) AS avg_signal,
    avg(call_drop_rate) AS avg_drop_rate,
    'REGIONAL_OUTAGE' AS alert_type
FROM valid_messages
WHERE event_time IS NOT NULL AND valid_messages.alert_type <> 'HIGH_LATENCY'
GROUP BY 1, 2, 3, 4
HAVING affected_towers >= 3
