WITH finite AS (
    SELECT * REPLACE (
        if(isfinite(lat), lat, NULL) AS lat,
        if(isfinite(lon), lon, NULL) AS lon,
        if(isfinite(temperature), temperature, NULL) AS temperature,
        if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed,
        if(isfinite(rain), rain, NULL) AS rain
    )
    FROM weather_observations
    WHERE tower_id IS NOT NULL
)
SELECT *,
    CASE
        WHEN rain > 5 OR wind_speed > 40 THEN 'HIGH'
        WHEN rain > 1 OR wind_speed > 20 OR cloud_cover > 80 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS weather_impact,
    observation_id = max(observation_id) OVER (PARTITION BY tower_id, fetched_at) AS last_of_instant,
    row_number() OVER (PARTITION BY tower_id ORDER BY fetched_at DESC, observation_id DESC) = 1 AS newest
FROM finite
