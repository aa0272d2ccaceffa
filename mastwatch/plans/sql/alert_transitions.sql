WITH readings AS (
    SELECT DISTINCT reading_id, tower_id, event_time, coalesce(alert_type, 'OK') AS status
    FROM valid_readings
    WHERE tower_id IS NOT NULL AND abs(epoch_us(received_at) - epoch_us(event_time)) <= 86400000000
), turns AS (
    SELECT * FROM readings
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY tower_id ORDER BY event_time, reading_id)
), steps AS (
    SELECT tower_id, status AS from_status, lead(status) OVER in_order AS to_status,
        (lead(epoch_us(event_time)) OVER in_order - epoch_us(event_time)) / 1e6 AS seconds
    FROM turns
    WINDOW in_order AS (PARTITION BY tower_id ORDER BY event_time, reading_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT tower_id) AS towers,
    avg(seconds) AS avg_dwell_s, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS exit_share
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
