WITH lags AS (
    SELECT DISTINCT reading_id, operator, time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
        epoch_us(received_at) - epoch_us(event_time) AS lag_us
    FROM tower_readings
    WHERE event_time IS NOT NULL
), sorted AS (
    SELECT operator, hour_start, count(*) AS readings, list(lag_us ORDER BY lag_us) AS ascending,
        count(*) FILTER (lag_us >= 0 AND lag_us < 150000) AS on_target
    FROM lags
    GROUP BY ALL
)
SELECT operator, hour_start, readings,
    ascending[(50 * readings + 99) // 100] AS p50_us,
    ascending[(95 * readings + 99) // 100] AS p95_us,
    ascending[(99 * readings + 99) // 100] AS p99_us,
    ascending[readings] AS max_us,
    on_target
FROM sorted
