SELECT *,
    CASE
        WHEN signal_strength < -90 THEN if(connected_users > 800, 'OVERLOADED', 'WEAK_SIGNAL')
        WHEN call_drop_rate > 0.05 THEN 'HIGH_DROP_RATE'
        WHEN latency_ms > 200 THEN 'HIGH_LATENCY'
    END AS alert_type,
    alert_type IS NOT NULL AS alerting,
    coalesce(alert_type <> 'HIGH_LATENCY', false) AS degraded,
    time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
    (event_time AT TIME ZONE 'UTC')::DATE AS event_date
FROM finite_readings
WHERE signal_strength BETWEEN -120 AND 0 AND latency_ms > 0 AND connected_users >= 0
