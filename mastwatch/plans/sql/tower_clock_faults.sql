WITH lags AS (
    SELECT DISTINCT reading_id, tower_id, time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
        (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag_s
    FROM tower_readings
    WHERE tower_id IS NOT NULL AND event_time IS NOT NULL
), hours AS (
    SELECT tower_id, hour_start, count(*) AS readings, -min(lag_s) FILTER (abs(lag_s) <= 86400) AS offset_s,
        CASE
            WHEN count(*) FILTER (abs(lag_s) > 86400) > readings / 2 THEN 'reset'
            WHEN count(*) FILTER (lag_s < -1 AND lag_s >= -86400) > readings / 2 THEN 'ahead'
            WHEN offset_s < -1 THEN 'behind'
        END AS fault
    FROM lags
    GROUP BY tower_id, hour_start
    HAVING readings >= 6
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tower_id ORDER BY hour_start DESC) AS from_end,
        from_end - row_number() OVER (PARTITION BY tower_id, fault ORDER BY hour_start DESC) AS spell
    FROM hours
)
SELECT tower_id, fault, min(hour_start) AS since, max(hour_start) + INTERVAL 1 HOUR AS until,
    min(from_end) = 1 AS lasts, sum(readings)::BIGINT AS readings, max(offset_s) FILTER (fault <> 'reset') AS offset_s
FROM numbered
WHERE fault IS NOT NULL
GROUP BY tower_id, fault, spell
