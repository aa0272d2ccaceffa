WITH readings AS (
    SELECT DISTINCT reading_id, tower_id, event_time, alerting
    FROM valid_readings
    WHERE tower_id IS NOT NULL AND abs(epoch_us(received_at) - epoch_us(event_time)) <= 86400000000
), turns AS (
    SELECT * FROM readings
    QUALIFY alerting IS DISTINCT FROM lag(alerting) OVER (PARTITION BY tower_id ORDER BY event_time, reading_id)
), timed AS (
    SELECT *,
        (lead(epoch_us(event_time)) OVER (PARTITION BY tower_id ORDER BY event_time, reading_id) - epoch_us(event_time))
            / 1e6 AS seconds
    FROM turns
)
SELECT tower_id, count(*) AS faults, count(seconds) AS recovered, avg(seconds) AS avg_recovery_s,
    max(seconds) AS max_recovery_s, max(event_time) FILTER (seconds IS NULL) AS open_since
FROM timed
WHERE alerting
GROUP BY tower_id
