WITH cover AS (
    SELECT d.other AS tower_id, d.distance_m
    FROM tower_distances d
    JOIN current_towers lte ON lte.tower_id = d.one
    WHERE lte.is_lte AND d.same_operator AND d.one_range > 0 AND d.distance_m <= d.one_range
)
SELECT tower_id, operator, area, radio, count(distance_m) AS covering_towers, min(distance_m) AS distance_m
FROM current_towers
LEFT JOIN cover USING (tower_id)
WHERE on_map AND operator IS NOT NULL AND NOT is_lte
GROUP BY ALL
