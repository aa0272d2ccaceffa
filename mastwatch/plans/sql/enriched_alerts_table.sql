SELECT tower_id, operator, area, alert_type, weather_impact, conclusion, rain, wind_speed,
    TRY_CAST(cloud_cover AS INTEGER) AS cloud_cover
FROM enriched_messages
WHERE cloud_cover IS NOT DISTINCT FROM TRY_CAST(cloud_cover AS INTEGER)
