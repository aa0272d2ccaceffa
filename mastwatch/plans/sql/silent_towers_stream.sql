WITH signs AS (
    SELECT DISTINCT tower_id, event_time
    FROM tower_readings
    WHERE tower_id IS NOT NULL AND abs(epoch_us(received_at) - epoch_us(event_time)) <= 86400000000
), gaps AS (
    SELECT tower_id, event_time AS last_seen,
        lead(event_time) OVER (PARTITION BY tower_id ORDER BY event_time) AS resumed_at,
        max(event_time) OVER () AS feed_end
    FROM signs
)
SELECT tower_id, last_seen, resumed_at,
    (epoch_us(coalesce(resumed_at, feed_end)) - epoch_us(last_seen)) / 1e6 AS silent_s
FROM gaps
WHERE silent_s > 900
