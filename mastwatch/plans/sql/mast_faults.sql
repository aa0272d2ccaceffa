SELECT lat, lon, window_start, count(DISTINCT tower_id) AS reporting_towers,
    count(DISTINCT tower_id) FILTER (degraded) AS affected_towers,
    affected_towers = reporting_towers AS whole_mast
FROM valid_readings
WHERE tower_id IS NOT NULL AND event_time IS NOT NULL AND lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY lat, lon, window_start
HAVING affected_towers >= 2
