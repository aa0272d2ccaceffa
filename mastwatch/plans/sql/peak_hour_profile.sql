WITH local_readings AS (
    SELECT *, hour(event_time AT TIME ZONE 'Africa/Cairo')::INTEGER AS local_hour,
        local_hour IN (7, 8, 9, 17, 18, 19) AS is_peak
    FROM valid_readings
    WHERE event_time IS NOT NULL
)
SELECT operator, local_hour, is_peak, count(*) AS readings, avg(signal_strength) AS avg_signal,
    avg(latency_ms) AS avg_latency_ms, avg(connected_users) AS avg_users,
    count(*) FILTER (is_peak_hour <> is_peak) AS flag_mismatches
FROM local_readings
GROUP BY ALL
