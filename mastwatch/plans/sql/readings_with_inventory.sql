SELECT r.reading_id, r.tower_id, r.event_time, r.signal_strength, t.tower_id IS NOT NULL AS listed,
    t.operator, t.radio, t.lat, t.lon, t.area, t.range_m,
    listed AND (
        r.operator IS DISTINCT FROM t.operator OR r.radio IS DISTINCT FROM t.radio OR r.area IS DISTINCT FROM t.area
    ) AS differs
FROM finite_readings r
LEFT JOIN current_towers t ON t.tower_id = r.tower_id
