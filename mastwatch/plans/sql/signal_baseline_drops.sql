WITH compared AS (
    SELECT reading_id, tower_id, event_time, signal_strength, count(*) OVER previous_hour AS baseline_readings,
        avg(signal_strength) OVER previous_hour AS baseline_mean,
        stddev_samp(signal_strength) OVER previous_hour AS baseline_stddev
    FROM (SELECT DISTINCT * FROM valid_readings WHERE tower_id IS NOT NULL AND event_time IS NOT NULL)
    WINDOW previous_hour AS (
        PARTITION BY tower_id ORDER BY epoch_us(event_time) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, (signal_strength - baseline_mean) / baseline_stddev AS z_score, signal_strength >= -90 AS above_limit
FROM compared
WHERE baseline_readings >= 6 AND baseline_stddev > 0.5 AND z_score < -4
