WITH latest AS (
    SELECT * FROM enriched_messages JOIN (SELECT message_id, received_at FROM tower_messages) USING (message_id)
    WHERE tower_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY received_at DESC, message_id DESC) = 1
), served AS (
    -- An alert whose cloud cover does not fit the enriched table is shown without weather.
    SELECT tower_id, operator, lat, lon, received_at, alert_type,
        if(cloud_cover IS NOT DISTINCT FROM TRY_CAST(cloud_cover AS INTEGER), weather_impact, NULL) AS weather_impact
    FROM latest
)
SELECT *,
    if(weather_impact IN ('MEDIUM', 'HIGH'), 'WEATHER_RELATED', alert_type) AS category,
    CASE category
        WHEN 'WEAK_SIGNAL' THEN 'yellow'
        WHEN 'HIGH_DROP_RATE' THEN 'red'
        WHEN 'HIGH_LATENCY' THEN 'orange'
        WHEN 'OVERLOADED' THEN 'blue'
        WHEN 'WEATHER_RELATED' THEN 'purple'
    END AS colour
FROM served
