SELECT cell AS tower_id, radio, ['Orange', 'Vodafone', 'e&', 'WE'][net] AS operator, net, lat, lon, range_m, area,
    cell IS NOT NULL
        AND row_number() OVER (PARTITION BY cell ORDER BY updated DESC NULLS LAST, record_id DESC) = 1 AS newest
FROM cell_registry
WHERE net BETWEEN 1 AND 4 AND isfinite(lat) AND isfinite(lon) AND lat <> 0 AND lon <> 0 AND range_m > 0
