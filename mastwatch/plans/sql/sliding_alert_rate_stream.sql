WITH spread AS (
    SELECT area, window_start - to_minutes(unnest([0, 10, 20])) AS window_start, alerting, signal_strength
    FROM valid_readings
    WHERE area IS NOT NULL AND event_time IS NOT NULL
)
SELECT area, window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS readings,
    count(*) FILTER (alerting) AS alerts, alerts / readings AS alert_share, avg(signal_strength) AS avg_signal
FROM spread
GROUP BY area, window_start
