WITH RECURSIVE towers AS (
    SELECT * FROM current_towers WHERE on_map AND operator IS NOT NULL AND range_m > 0
), links AS (
    SELECT one, other
    FROM tower_distances
    WHERE same_operator AND one_range > 0 AND other_range > 0 AND distance_m <= least(one_range, other_range)
), reached(tower_id, hops, lte_tower_id) USING KEY (tower_id) AS (
    SELECT tower_id, 0, tower_id FROM towers WHERE is_lte
    UNION ALL
    SELECT l.other, min(r.hops) + 1, min(r.lte_tower_id)
    FROM reached r
    JOIN links l ON l.one = r.tower_id
    WHERE l.other NOT IN (SELECT tower_id FROM recurring.reached)
    GROUP BY l.other
)
SELECT tower_id, operator, radio, hops, lte_tower_id FROM towers LEFT JOIN reached USING (tower_id)
