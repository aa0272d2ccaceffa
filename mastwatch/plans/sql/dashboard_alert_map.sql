WITH latest AS (
    SELECT * FROM valid_readings
    WHERE alerting AND tower_id IS NOT NULL AND event_time IS NOT NULL AND lat <> 0 AND lon <> 0
    QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY event_time DESC, reading_id DESC) = 1
)
SELECT a.tower_id, a.operator, a.lat, a.lon, a.event_time, a.alert_type,
    coalesce(w.weather_impact, 'LOW') AS weather_impact,
    if(w.weather_impact <> 'LOW', 'WEATHER_RELATED', a.alert_type) AS category,
    CASE category
        WHEN 'WEAK_SIGNAL' THEN 'yellow'
        WHEN 'HIGH_DROP_RATE' THEN 'red'
        WHEN 'HIGH_LATENCY' THEN 'orange'
        WHEN 'OVERLOADED' THEN 'blue'
        WHEN 'WEATHER_RELATED' THEN 'purple'
    END AS colour
FROM latest a
LEFT JOIN graded_observations w ON w.tower_id = a.tower_id AND w.fetched_at <= a.event_time
QUALIFY row_number() OVER (PARTITION BY a.tower_id ORDER BY w.fetched_at DESC, w.observation_id DESC) = 1
