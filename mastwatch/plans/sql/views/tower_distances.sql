SELECT a.tower_id AS one, b.tower_id AS other, a.operator = b.operator AS same_operator,
    a.range_m AS one_range, b.range_m AS other_range,
    2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS distance_m
FROM current_towers a JOIN current_towers b ON a.on_map AND b.on_map
WHERE distance_m <= greatest(a.range_m, 2000)
