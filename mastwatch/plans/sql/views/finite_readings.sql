SELECT * REPLACE (
    if(isfinite(lat), lat, NULL) AS lat,
    if(isfinite(lon), lon, NULL) AS lon,
    if(isfinite(signal_strength), signal_strength, NULL) AS signal_strength,
    if(isfinite(latency_ms), latency_ms, NULL) AS latency_ms,
    if(isfinite(call_drop_rate), call_drop_rate, NULL) AS call_drop_rate
)
FROM tower_readings
