SELECT tower_id, observation_id, operator, lat, lon, temperature, wind_speed, rain, cloud_cover, fetched_at,
    weather_impact
FROM graded_observations
WHERE newest
