WITH instants AS (
    SELECT * FROM valid_readings
    WHERE tower_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tower_id, event_time ORDER BY reading_id DESC) = 1
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY tower_id ORDER BY event_time) - row_number() OVER (
            PARTITION BY tower_id, signal_strength, latency_ms, connected_users, call_drop_rate ORDER BY event_time
        ) AS run
    FROM instants
)
SELECT tower_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings,
    signal_strength, latency_ms, connected_users, call_drop_rate
FROM numbered
GROUP BY tower_id, run, signal_strength, latency_ms, connected_users, call_drop_rate
HAVING readings >= 6
