WITH stored AS (
    SELECT *, coalesce(rain, wind_speed, cloud_cover) IS NULL AS blind
    FROM enriched_messages JOIN (SELECT message_id, received_at FROM tower_messages) USING (message_id)
), repaired AS (
    SELECT message_id, tower_id, alert_type, w.temperature, w.wind_speed, w.rain, w.cloud_cover, w.weather_impact,
        CASE w.weather_impact
            WHEN 'HIGH' THEN 'Weather is the main cause of the issue'
            WHEN 'MEDIUM' THEN 'Weather may be a partial cause'
            ELSE 'Technical issue — not weather related'
        END AS conclusion,
        'repaired' AS repair_status, response_id
    FROM stored JOIN decoded_responses w USING (lat, lon)
    WHERE blind AND coalesce(w.rain, w.wind_speed, w.cloud_cover) IS NOT NULL
        AND abs(epoch_us(fetched_at) - epoch_us(received_at)) <= 3600000000
    QUALIFY row_number() OVER (
        PARTITION BY message_id ORDER BY abs(epoch_us(fetched_at) - epoch_us(received_at)), response_id DESC
    ) = 1
)
SELECT * FROM repaired
UNION ALL
SELECT message_id, tower_id, alert_type, temperature, wind_speed, rain, cloud_cover, weather_impact, conclusion,
    if(blind, 'unresolved', 'kept'), NULL
FROM stored ANTI JOIN repaired USING (message_id)
