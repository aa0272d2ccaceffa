WITH readings AS (
    SELECT DISTINCT reading_id, tower_id, event_time, signal_strength,
        (epoch_us(event_time) - max(epoch_us(event_time)) OVER (PARTITION BY tower_id)) / 3.6e9 AS hours
    FROM valid_readings
    WHERE tower_id IS NOT NULL AND abs(epoch_us(received_at) - epoch_us(event_time)) <= 86400000000
)
SELECT tower_id, count(*) AS readings, regr_slope(signal_strength, hours) AS slope_db_per_hour,
    regr_intercept(signal_strength, hours) AS fitted_signal,
    if(fitted_signal <= -90, 0, (-90 - fitted_signal) / slope_db_per_hour) AS hours_to_limit
FROM readings
GROUP BY tower_id
HAVING count(DISTINCT event_time) >= 24 AND slope_db_per_hour < -0.2
