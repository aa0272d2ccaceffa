WITH alerts AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY tower_id ORDER BY event_time) + INTERVAL 15 MINUTE AS begins
    FROM valid_readings
    WHERE alerting AND tower_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY tower_id ORDER BY event_time) AS episode FROM alerts
)
SELECT tower_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS alerts,
    min(signal_strength) AS min_signal, max(latency_ms) AS max_latency_ms
FROM numbered
GROUP BY tower_id, episode
