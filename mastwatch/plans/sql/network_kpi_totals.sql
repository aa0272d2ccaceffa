WITH spread AS (
    SELECT *, unnest(['operator_radio', 'operator', 'radio', 'network']) AS breakdown
    FROM valid_readings
    WHERE event_time IS NOT NULL
)
SELECT hour_start, breakdown,
    if(breakdown LIKE 'operator%', operator, NULL) AS operator,
    if(breakdown LIKE '%radio', radio, NULL) AS radio,
    count(*) AS readings,
    count(DISTINCT tower_id) AS towers,
    count(*) FILTER (alert_type = 'OVERLOADED') AS overloaded,
    count(*) FILTER (alert_type = 'WEAK_SIGNAL') AS weak_signal,
    count(*) FILTER (alert_type = 'HIGH_DROP_RATE') AS high_drop_rate,
    count(*) FILTER (alert_type = 'HIGH_LATENCY') AS high_latency
FROM spread
GROUP BY 1, 2, 3, 4
