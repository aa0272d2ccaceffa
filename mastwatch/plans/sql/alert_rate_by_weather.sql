SELECT r.radio,
    if(w.fetched_at >= r.event_time - INTERVAL 2 HOUR, w.weather_impact, 'UNKNOWN') AS weather_impact,
    count(*) AS readings, count(*) FILTER (r.alerting) AS alerts, alerts / readings AS alert_share,
    avg(r.signal_strength) AS avg_signal
FROM valid_readings r
ASOF LEFT JOIN (SELECT * FROM graded_observations WHERE last_of_instant) w
    ON w.tower_id = r.tower_id AND w.fetched_at <= r.event_time
GROUP BY 1, 2
