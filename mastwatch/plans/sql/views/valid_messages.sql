SELECT *,
    CASE
        WHEN signal_strength < -90 THEN if(connected_users > 800, 'OVERLOADED', 'WEAK_SIGNAL')
        WHEN call_drop_rate > 0.05 THEN 'HIGH_DROP_RATE'
        WHEN latency_ms > 200 THEN 'HIGH_LATENCY'
    END AS alert_type
FROM decoded_messages
WHERE valid
