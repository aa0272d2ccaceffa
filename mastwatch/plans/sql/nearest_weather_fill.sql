WITH closest AS (
    SELECT t.tower_id, s.tower_id AS station_id,
        2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians(s.lat - t.lat) / 2), 2)
            + cos(radians(t.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - t.lon) / 2), 2)
        ))) AS distance_m,
        s.fetched_at, s.temperature, s.wind_speed, s.rain, s.cloud_cover
    FROM current_towers t
    JOIN graded_observations s ON s.newest AND s.lat <> 0 AND abs(s.lat) <= 90 AND s.lon <> 0 AND abs(s.lon) <= 180
    WHERE distance_m <= 10000
    QUALIFY row_number() OVER (PARTITION BY t.tower_id ORDER BY distance_m, station_id) = 1
)
SELECT t.tower_id, c.* EXCLUDE (tower_id)
FROM current_towers t
LEFT JOIN closest c ON c.tower_id = t.tower_id
WHERE t.on_map
