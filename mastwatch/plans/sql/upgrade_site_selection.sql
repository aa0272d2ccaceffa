WITH RECURSIVE towers AS (
    SELECT * FROM current_towers WHERE on_map AND operator IS NOT NULL AND area IS NOT NULL AND range_m > 0 AND NOT is_lte
), candidates AS (
    SELECT a.area, a.operator, a.tower_id, list(b.tower_id) AS reaches
    FROM tower_distances d
    JOIN towers a ON a.tower_id = d.one
    JOIN towers b ON b.tower_id = d.other AND b.area = a.area
    WHERE d.same_operator AND d.distance_m <= d.one_range
    GROUP BY ALL
), picks AS (
    SELECT area, operator, 0 AS pick_no, NULL::BIGINT AS tower_id, 0::BIGINT AS newly_reached,
        list(towers.tower_id) AS unreached
    FROM towers
    GROUP BY area, operator
    UNION ALL
    SELECT p.area, p.operator, p.pick_no + 1, c.tower_id, len(list_intersect(p.unreached, c.reaches)) AS gain,
        list_filter(p.unreached, lambda id: NOT list_contains(c.reaches, id))
    FROM picks p
    JOIN candidates c ON c.area = p.area AND c.operator = p.operator
    WHERE p.pick_no < 3 AND len(p.unreached) > 0
    QUALIFY row_number() OVER (PARTITION BY p.area, p.operator ORDER BY gain DESC, c.tower_id) = 1
)
SELECT area, operator, pick_no, tower_id, newly_reached, len(unreached) AS still_unreached FROM picks WHERE pick_no > 0
