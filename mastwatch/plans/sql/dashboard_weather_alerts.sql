SELECT r.operator, r.alert_type, coalesce(w.weather_impact, 'LOW') AS weather_impact, count(*) AS alerts,
    count(DISTINCT r.tower_id) AS towers, count(*) FILTER (w.tower_id IS NULL) AS without_weather
FROM valid_readings r
LEFT JOIN (SELECT * FROM graded_observations WHERE newest) w ON w.tower_id = r.tower_id
WHERE r.alerting
GROUP BY 1, 2, 3
