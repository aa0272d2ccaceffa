WITH fronted AS (
    SELECT *,
        max(event_time) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM valid_readings
    WHERE event_time IS NOT NULL
), judged AS (
    SELECT delay_s, reading_id, tower_id, event_time < front - to_seconds(delay_s) AS is_late,
        window_start + INTERVAL 10 MINUTE <= front - to_seconds(delay_s) AS is_dropped
    FROM (VALUES (0), (10), (60), (600), (3600)) delays(delay_s)
    LEFT JOIN fronted ON true
)
SELECT delay_s, count(reading_id) AS readings, count(*) FILTER (is_late) AS late,
    count(*) FILTER (is_dropped) AS dropped, count(DISTINCT tower_id) FILTER (is_dropped) AS towers_hit
FROM judged
GROUP BY delay_s
