SELECT w.observation_id, w.tower_id, w.fetched_at, count(DISTINCT r.reading_id) AS alerts,
    min(r.event_time) AS first_alert_at, min(r.signal_strength) AS min_signal
FROM graded_observations w
LEFT JOIN (SELECT * FROM valid_readings WHERE alerting) r
    ON r.tower_id = w.tower_id AND r.event_time >= w.fetched_at AND r.event_time < w.fetched_at + INTERVAL 1 HOUR
WHERE w.weather_impact = 'HIGH'
GROUP BY ALL
