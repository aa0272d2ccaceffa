WITH measures AS (
    UNPIVOT (
        SELECT tower_id, hour_start, avg(signal_strength) AS signal_strength, avg(latency_ms) AS latency_ms,
            avg(call_drop_rate) AS call_drop_rate
        FROM valid_readings
        GROUP BY ALL
    ) ON signal_strength, latency_ms, call_drop_rate INTO NAME measure_name VALUE y
), weather AS (
    UNPIVOT (
        SELECT tower_id, time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, avg(temperature) AS temperature,
            avg(wind_speed) AS wind_speed, avg(rain) AS rain, avg(cloud_cover) AS cloud_cover
        FROM graded_observations
        GROUP BY ALL
    ) ON temperature, wind_speed, rain, cloud_cover INTO NAME weather_value VALUE x
)
SELECT weather_value, measure_name, count(x) AS tower_hours,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (
    FROM unnest(['temperature', 'wind_speed', 'rain', 'cloud_cover']) w(weather_value),
        unnest(['signal_strength', 'latency_ms', 'call_drop_rate']) m(measure_name)
)
LEFT JOIN (FROM weather JOIN measures USING (tower_id, hour_start)) USING (weather_value, measure_name)
GROUP BY weather_value, measure_name
