SELECT * REPLACE (if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon),
    lat <> 0 AND abs(lat) <= 90 AND lon <> 0 AND abs(lon) <= 180 AS on_map,
    radio IS NOT DISTINCT FROM 'LTE' AS is_lte
FROM tower_inventory
WHERE tower_id IS NOT NULL
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY tower_id)
