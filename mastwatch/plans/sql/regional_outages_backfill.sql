WITH judged AS (
    SELECT *,
        max(event_time) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            >= window_start + INTERVAL 610 SECOND AS dropped
    FROM valid_readings
    WHERE event_time IS NOT NULL
)
SELECT area, operator, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(DISTINCT tower_id) AS affected_towers, avg(signal_strength) AS avg_signal,
    avg(call_drop_rate) AS avg_drop_rate, count(DISTINCT tower_id) FILTER (dropped IS NOT TRUE) AS towers_live,
    towers_live < 3 AS missed_live
FROM judged
WHERE degraded
GROUP BY area, operator, window_start
HAVING affected_towers >= 3
