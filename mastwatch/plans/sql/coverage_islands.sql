WITH RECURSIVE links AS (
    SELECT one, other
    FROM tower_distances
    WHERE same_operator AND one_range > 0 AND other_range > 0 AND distance_m <= least(one_range, other_range)
), connected AS (
    SELECT * FROM links
    UNION
    SELECT c.one, l.other FROM connected c JOIN links l ON l.one = c.other
)
SELECT c.one AS tower_id, t.operator, min(c.other) AS island_id, count(*) AS island_towers,
    count(*) FILTER (t.is_lte) AS island_lte_towers
FROM connected c
JOIN current_towers t ON t.tower_id = c.other
GROUP BY c.one, t.operator
